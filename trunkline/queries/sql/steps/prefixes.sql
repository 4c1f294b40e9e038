SELECT call_class, dial_prefix, min(geo_id) AS geo_id, count(*) AS candidates
FROM (
    SELECT 'domestic' AS call_class, npanxx AS dial_prefix, geo_id FROM geography_dim WHERE dial_code = '1'
    UNION ALL
    SELECT 'international', dial_code, geo_id FROM geography_dim WHERE dial_code > '1')
WHERE regexp_matches(dial_prefix, '[^\x00-\x20]')
GROUP BY ALL
