SELECT message_id, topic_partition, arrived_at, arrived_at::DATE AS ingest_date, raw_line FROM cdr_messages
