-- uses: records.files, calls, prefixes, places
WITH ends AS (
    SELECT number, coalesce(state_name, 'unknown') AS state,
        CASE WHEN isfinite(latitude) THEN radians(latitude) END AS lat,
        CASE WHEN isfinite(longitude) THEN radians(longitude) END AS lon,
        cos(lat) * cos(lon) AS x, cos(lat) * sin(lon) AS y, sin(lat) AS z
    FROM places LEFT JOIN geography_dim USING (geo_id) WHERE call_class = 'domestic')
SELECT a.state AS orig_state, b.state AS term_state, count(*) AS calls,
    count(*) FILTER (call_status = 'S') AS answers,
    avg(2 * 6371 * atan2(
        sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2)),
        sqrt(pow(a.x + b.x, 2) + pow(a.y + b.y, 2) + pow(a.z + b.z, 2)))) AS avg_distance_km
FROM calls JOIN ends AS a ON a.number = orig_number JOIN ends AS b ON b.number = term_number
WHERE call_class = 'domestic' GROUP BY 1, 2
