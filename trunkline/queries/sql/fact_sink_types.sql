WITH narrow AS (
    SELECT * REPLACE (
        date_trunc('millisecond', call_ts) AS call_ts,
        (((geo_id::HUGEINT + 2147483648) & 4294967295) - 2147483648)::INTEGER AS geo_id,
        (((cust_id::HUGEINT + 32768) & 65535) - 32768)::SMALLINT AS cust_id,
        (((vend_id::HUGEINT + 32768) & 65535) - 32768)::SMALLINT AS vend_id,
        (((cust_rel_id::HUGEINT + 32768) & 65535) - 32768)::SMALLINT AS cust_rel_id,
        (((vend_rel_id::HUGEINT + 32768) & 65535) - 32768)::SMALLINT AS vend_rel_id,
        (((route::HUGEINT + 128) & 255) - 128)::TINYINT AS route)
    FROM cdr_fact)
SELECT n.*,
    n.geo_id <> f.geo_id OR n.cust_id <> f.cust_id OR n.vend_id <> f.vend_id OR n.route <> f.route
        OR n.cust_rel_id <> f.cust_rel_id OR n.vend_rel_id <> f.vend_rel_id AS wrapped
FROM narrow AS n JOIN cdr_fact AS f ON n.id = f.id
