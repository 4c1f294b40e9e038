SELECT reading, 'fact_load' AS consumer_group, topic_partition, count(*) AS published,
    count(*) FILTER (NOT waits) AS committed, count(*) FILTER (waits) AS lag_messages,
    min(arrived_at) FILTER (waits) AS oldest_waiting_at
FROM (
    SELECT *, reading = 1 AND arrived_at >= max(arrived_at) OVER () - INTERVAL 24 HOUR AS waits
    FROM (SELECT *, unnest([1, 2]) AS reading FROM cdr_messages))
GROUP BY reading, topic_partition
