-- uses: parsed, records.messages, calls, segments, attempts, keyed, prefixes, places, new_facts
SELECT * EXCLUDE (i_iam_t) FROM new_facts
