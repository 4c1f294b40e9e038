WITH dated AS (SELECT vend_id, call_ts::DATE AS utc_date, call_ts FROM cdr_fact),
spans AS (
    SELECT *, utc_date::TIMESTAMP + to_minutes(15 * unnest(range(93))) AS busy_start
    FROM (SELECT DISTINCT vend_id, utc_date FROM dated))
SELECT vend_id, utc_date, busy_start,
    count(*) FILTER (call_ts >= busy_start AND call_ts < busy_start + INTERVAL 1 HOUR) AS busy_seizures,
    count(*) AS day_seizures, busy_seizures / day_seizures AS concentration
FROM spans JOIN dated USING (vend_id, utc_date) GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY vend_id, utc_date ORDER BY busy_seizures DESC, busy_start) = 1
