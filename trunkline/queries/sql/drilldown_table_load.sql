-- uses: records.files, calls, segments, attempts, keyed, prefixes, places
SELECT timezone('America/Chicago', timezone('UTC', i_iam_t))::DATE AS call_date, cdr_seq, i_iam_t AS call_ts,
    coalesce(geo_id, 0) AS geo_id, cust_id, vend_id, cust_rel_id, vend_rel_id, route, connected, early_event,
    call_duration_cust, i_pdd, e_pdd, orig_number, term_number
FROM keyed JOIN places USING (call_class, term_number)
