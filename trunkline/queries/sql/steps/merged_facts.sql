SELECT * FROM cdr_fact WHERE id NOT IN (SELECT id FROM last_writes)
UNION ALL BY NAME
SELECT * EXCLUDE (write_seq) FROM last_writes
