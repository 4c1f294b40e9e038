-- uses: last_writes
WITH same AS (SELECT * EXCLUDE (write_seq) FROM last_writes INTERSECT SELECT * FROM cdr_fact)
SELECT id, write_seq,
    CASE WHEN id NOT IN (SELECT id FROM cdr_fact) THEN 'inserted'
         WHEN id IN (SELECT id FROM same) THEN 'unchanged' ELSE 'updated' END AS outcome,
    * EXCLUDE (id, write_seq)
FROM last_writes
