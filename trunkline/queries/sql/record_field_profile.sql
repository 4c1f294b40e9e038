-- uses: parsed
WITH declared AS (
    SELECT p::INTEGER AS field_position,
        CASE WHEN p IN (2, 3) THEN 'bigint' WHEN p = 82 THEN 'double' WHEN p = 137 THEN 'float'
             WHEN p IN (5, 21, 28, 29, 30, 34, 35, 41, 121) OR p BETWEEN 48 AND 52 THEN 'timestamp'
             WHEN p IN (8, 16, 17, 19, 20, 53, 70, 81, 128, 129, 133, 134, 136, 138, 139)
                 OR p BETWEEN 22 AND 27 OR p BETWEEN 36 AND 40 OR p BETWEEN 42 AND 45 OR p BETWEEN 63 AND 68
                 OR p BETWEEN 74 AND 77 OR p BETWEEN 83 AND 86 OR p BETWEEN 97 AND 120 THEN 'int'
             ELSE 'string' END AS field_type
    FROM range(1, 163) AS positions(p)),
found AS (
    SELECT generate_subscripts(texts, 1) AS field_position, unnest(texts) AS text, unnest(ints) AS as_int,
        unnest(times) AS as_time
    FROM parsed WHERE len(texts) = 162)
SELECT field_position, field_type, count(*) FILTER (text = '') AS empty_values,
    count(*) FILTER (CASE field_type
        WHEN 'string' THEN text <> '' WHEN 'int' THEN as_int IS NOT NULL
        WHEN 'timestamp' THEN as_time IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?') END) AS readable_values,
    count(text) - empty_values - readable_values AS unreadable_values,
    coalesce(max(length(text)), 0)::INTEGER AS max_length
FROM declared LEFT JOIN found USING (field_position) GROUP BY 1, 2
