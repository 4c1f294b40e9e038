-- uses: facts
WITH placed AS (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_map
    FROM facts LEFT JOIN geography_dim USING (geo_id) WHERE early_event = 0)
SELECT call_date, floor(CASE WHEN on_map THEN latitude END)::INTEGER AS cell_lat,
    floor(CASE WHEN on_map THEN longitude END)::INTEGER AS cell_lon, count(*) AS calls,
    count(*) FILTER (connected = 1) AS answers, sum(call_duration_cust) AS talk_seconds,
    count(DISTINCT geo_id) AS places
FROM placed GROUP BY 1, 2, 3
