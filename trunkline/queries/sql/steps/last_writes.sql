SELECT * FROM fact_writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC) = 1
