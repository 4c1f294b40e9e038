-- uses: records.files, calls, segments, attempts
WITH visits AS (
    SELECT *, e_tg_id <> 0 AND route > min(route) OVER same_trunk AS again, count(*) OVER same_trunk AS on_trunk
    FROM attempts WINDOW same_trunk AS (PARTITION BY call_no, e_tg_id))
SELECT cdr_seq, count(*)::INTEGER AS attempts,
    (count(DISTINCT e_tg_id) FILTER (e_tg_id <> 0))::INTEGER AS distinct_trunks,
    min(route) FILTER (again) AS first_repeat_route, arg_min(e_tg_id, route) FILTER (again) AS loop_trunk,
    (arg_min(on_trunk, route) FILTER (again))::INTEGER AS loop_trunk_attempts
FROM visits GROUP BY call_no, cdr_seq HAVING bool_or(again)
