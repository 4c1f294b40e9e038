WITH tried AS (
    SELECT call_no, place, trunk, cause, true AS early_event
    FROM segments WHERE trunk IS NOT NULL AND cause IS NOT NULL
    UNION ALL
    SELECT call_no, NULL, e_tg_id, e_rel_cause, false FROM calls)
SELECT
    calls.* REPLACE (
        trunk AS e_tg_id, cause AS e_rel_cause,
        CASE WHEN early_event THEN 0 ELSE coalesce(call_duration_cust, 0) END AS call_duration_cust,
        CASE WHEN early_event THEN 0 ELSE i_pdd END AS i_pdd,
        CASE WHEN early_event THEN 0 ELSE e_pdd END AS e_pdd),
    row_number() OVER (PARTITION BY call_no ORDER BY place NULLS LAST)::INTEGER AS route,
    call_status = 'S' AND NOT early_event AS connected,
    early_event
FROM calls JOIN tried USING (call_no)
