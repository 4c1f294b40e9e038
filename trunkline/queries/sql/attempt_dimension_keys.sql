-- uses: records.files, calls, segments, attempts, keyed
SELECT cdr_seq, route, cust_id, vend_id, cust_rel_id, vend_rel_id FROM keyed
