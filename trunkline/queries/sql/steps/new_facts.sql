SELECT date_trunc('millisecond', arrived_at) AS call_ts, coalesce(geo_id, 0) AS geo_id, cust_id, vend_id,
    cust_rel_id, vend_rel_id, route, connected::TINYINT AS connected, early_event::TINYINT AS early_event,
    call_duration_cust::DOUBLE AS call_duration_cust, i_pdd, e_pdd, orig_number, term_number, message_id,
    i_iam_t
FROM keyed JOIN places USING (call_class, term_number)
