WITH split AS (SELECT *, string_split(raw_line, ';') AS texts FROM cdr_messages),
typed AS (
    SELECT *,
        list_transform(texts, lambda t:
            CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INTEGER) END) AS ints,
        list_transform(texts, lambda t:
            CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?')
                 THEN try_cast(try_cast(t AS DOUBLE) AS FLOAT) END) AS floats,
        list_transform(texts, lambda t:
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d\+([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                      AND NOT starts_with(t, '0000')
                 THEN try_cast(replace(t, '+', ' ') AS TIMESTAMP) END) AS times
    FROM split)
SELECT *,
    nullif(texts[7], '') AS call_status, coalesce(nullif(texts[9], ''), '0') AS cpn,
    nullif(texts[10], '') AS cn, coalesce(nullif(texts[11], ''), '0') AS dn,
    nullif(texts[12], '') AS addr_nature, coalesce(ints[20], 0) AS i_tg_id, times[21] AS i_iam_t,
    times[29] AS i_acm_t, nullif(texts[32], '') AS r_lrn, times[34] AS i_rel_t,
    coalesce(ints[36], 0) AS i_rel_cause, coalesce(ints[40], 0) AS e_tg_id, times[41] AS e_setup_t,
    times[49] AS e_acm_t, times[51] AS e_rel_t, coalesce(ints[53], 0) AS e_rel_cause,
    nullif(texts[72], '') AS i_jip, nullif(texts[132], '') AS early_events,
    coalesce(floats[137], 0) AS call_duration_cust
FROM typed
