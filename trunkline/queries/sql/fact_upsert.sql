-- uses: last_writes, merged_facts
SELECT * FROM merged_facts
