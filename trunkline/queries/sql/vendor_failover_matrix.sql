-- uses: records.files, calls, segments, attempts
SELECT a.e_tg_id AS from_trunk, b.e_tg_id AS to_trunk, count(*) AS handovers,
    count(*) FILTER (b.connected) AS rescued, count(*) / sum(count(*)) OVER (PARTITION BY a.e_tg_id) AS share
FROM attempts AS a JOIN attempts AS b ON a.call_no = b.call_no AND b.route = a.route + 1 GROUP BY 1, 2
