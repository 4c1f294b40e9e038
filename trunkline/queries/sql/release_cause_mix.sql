WITH mix AS (SELECT vend_id, vend_rel_id, count(*) AS failures FROM cdr_fact WHERE connected = 0 GROUP BY ALL)
SELECT vend_id, vend_rel_id, release_code_number, cause_name, failures,
    failures / sum(failures) OVER (PARTITION BY vend_id) AS share,
    sum(failures) OVER (PARTITION BY vend_rel_id) / sum(failures) OVER () AS network_share,
    rank() OVER (PARTITION BY vend_id ORDER BY failures DESC)::INTEGER AS cause_rank
FROM mix LEFT JOIN release_code_dim ON rel_code_id = vend_rel_id
