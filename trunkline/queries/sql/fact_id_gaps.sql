SELECT id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - 1 - id AS missing_rows
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM cdr_fact)
WHERE next_id - 1 > id
