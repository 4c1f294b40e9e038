SELECT gc_id, update_t, cdr_seq, call_duration_cust,
    (SELECT count(*) FROM call_records WHERE gc_id = different.gc_id) AS deliveries,
    count(*) OVER (PARTITION BY gc_id) AS versions
FROM (SELECT DISTINCT * FROM call_records WHERE gc_id <> '') AS different
QUALIFY row_number() OVER (
    PARTITION BY gc_id ORDER BY update_t DESC NULLS LAST, cdr_seq DESC, call_duration_cust DESC NULLS LAST) = 1
