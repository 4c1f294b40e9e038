WITH marked AS (
    SELECT *, coalesce(lag(early_event) OVER earlier = 1 AND lag(id) OVER earlier - 1 = id
        AND lag(route::BIGINT) OVER earlier + 1 = route AND lag(call_ts) OVER earlier = call_ts
        AND lag(cust_id) OVER earlier = cust_id, false) AS continues
    FROM cdr_fact
    WINDOW earlier AS (ORDER BY id DESC)
), calls AS (
    SELECT first_id, call_ts, cust_id, arg_max(vend_id, id) AS first_vend_id, arg_min(vend_id, id) AS last_vend_id,
        count(*)::INT AS attempts, arg_min(connected, id) AS connected,
        arg_min(call_duration_cust, id) AS call_duration_cust,
        min(route) = 1 AND arg_min(early_event, id) = 0 AS complete,
        list((geo_id, cust_id, vend_id, cust_rel_id, vend_rel_id, route, connected, early_event, call_duration_cust,
            i_pdd, e_pdd) ORDER BY route) AS content
    FROM (SELECT *, min(id) FILTER (NOT continues) OVER (ORDER BY id DESC) AS first_id FROM marked)
    GROUP BY first_id, call_ts, cust_id
)
SELECT * EXCLUDE (content),
    IF(complete AND lag(call_ts) OVER twins + INTERVAL 10 SECOND >= call_ts, lag(first_id) OVER twins, NULL) AS copy_of
FROM calls
WINDOW twins AS (PARTITION BY content ORDER BY call_ts, first_id DESC)
