-- uses: records.files, calls, segments, attempts
WITH failed AS (
    SELECT (SELECT min(vend_id) FROM vendor_dim WHERE vendor_trunk_id = e_tg_id) AS vend_id,
        time_bucket(INTERVAL 15 MINUTE, i_iam_t) AS window_start, cdr_seq, i_iam_t, route, e_rel_cause,
        orig_number, term_number
    FROM attempts WHERE NOT connected AND i_iam_t IS NOT NULL),
worst AS (
    SELECT vend_id, window_start FROM failed GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY vend_id ORDER BY count(*) DESC, window_start) = 1)
SELECT * FROM failed JOIN worst USING (vend_id, window_start)
