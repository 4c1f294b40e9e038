SELECT i_cce_id, cdr_seq + 1 AS first_missing, next_seq - 1 AS last_missing,
    next_seq - cdr_seq - 1 AS missing_records
FROM (
    SELECT *, lead(cdr_seq) OVER (PARTITION BY i_cce_id ORDER BY cdr_seq) AS next_seq
    FROM (SELECT DISTINCT i_cce_id, cdr_seq FROM call_records WHERE i_cce_id IS NOT NULL))
WHERE next_seq - 1 > cdr_seq
