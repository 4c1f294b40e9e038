-- uses: parsed, records.messages, calls, segments, attempts, prefixes, places
WITH spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM attempts JOIN places USING (call_class, term_number) LEFT JOIN geography_dim USING (geo_id))
SELECT window_start, e_tg_id, coalesce(country_name, 'unknown') AS country_name, count(*) AS seizures,
    count(*) FILTER (connected) AS answers, 100 * answers / seizures AS asr,
    avg(e_pdd) FILTER (NOT early_event) AS avg_e_pdd
FROM spread GROUP BY 1, 2, 3
