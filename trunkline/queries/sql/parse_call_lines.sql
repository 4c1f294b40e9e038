-- uses: parsed, records.messages
SELECT * EXCLUDE (topic_partition, arrived_at) FROM records
