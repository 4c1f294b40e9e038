-- uses: records.files, calls, segments, attempts
SELECT cdr_seq, route, e_tg_id, e_rel_cause, connected, early_event, call_duration_cust, i_pdd, e_pdd
FROM attempts
