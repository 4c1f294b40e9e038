-- uses: records.files, calls, segments, attempts
WITH paths AS (
    SELECT i_tg_id, call_status, string_agg(e_tg_id::VARCHAR, '>' ORDER BY route) AS route_path
    FROM attempts GROUP BY call_no, i_tg_id, call_status HAVING count(*) >= 2)
SELECT i_tg_id, row_number() OVER (PARTITION BY i_tg_id ORDER BY count(*) DESC, route_path)::INTEGER AS path_rank,
    route_path, count(*) AS calls, count(*) FILTER (call_status = 'S') AS answers
FROM paths GROUP BY i_tg_id, route_path QUALIFY path_rank <= 5
