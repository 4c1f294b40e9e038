-- uses: facts
WITH daily AS (
    SELECT cust_id,
        CASE WHEN dial_code = '1' THEN 'domestic' WHEN dial_code > '1' THEN 'international' ELSE 'unknown' END
            AS call_class,
        call_date, count(*) AS answers, sum(call_duration_cust) / 60 AS talk_minutes
    FROM facts LEFT JOIN geography_dim USING (geo_id) WHERE connected = 1 GROUP BY 1, 2, 3)
SELECT *, sum(talk_minutes) OVER (PARTITION BY cust_id, call_class, date_trunc('month', call_date) ORDER BY call_date)
    AS month_to_date_minutes
FROM daily
