-- uses: records.files, calls, segments
SELECT i_cce_id,
    CASE WHEN trunk_text IS NULL THEN 'missing_trunk' WHEN cause_text IS NULL THEN 'missing_cause'
         WHEN trunk IS NULL THEN 'bad_trunk' ELSE 'bad_cause' END AS reason,
    count(*) AS segments, count(DISTINCT call_no) AS calls
FROM segments JOIN calls USING (call_no)
WHERE trunk IS NULL OR cause IS NULL GROUP BY 1, 2
