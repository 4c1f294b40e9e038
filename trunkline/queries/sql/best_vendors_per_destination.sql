WITH contenders AS (
    SELECT coalesce(country_name, '') AS country_name, coalesce(state_name, '') AS state_name, vend_id,
        count(*) AS seizures, count(*) FILTER (connected = 1) AS answers, 100 * answers / seizures AS asr
    FROM cdr_fact JOIN geography_dim USING (geo_id) WHERE vend_id <> 0 GROUP BY 1, 2, 3 HAVING seizures >= 20)
SELECT country_name, state_name,
    row_number() OVER (PARTITION BY country_name, state_name ORDER BY asr DESC, seizures DESC, vend_id)::INTEGER
        AS route_rank,
    vend_id, seizures, answers, asr
FROM contenders QUALIFY route_rank <= 3
