-- uses: parsed
WITH checked AS (
    SELECT message_id, raw_line,
        CASE WHEN coalesce(raw_line, '') = '' THEN 0 ELSE len(texts) END::INTEGER AS field_count,
        CASE WHEN field_count = 162 THEN list_min(
            list_filter([20, 36, 40, 53], lambda p: texts[p] <> '' AND ints[p] IS NULL)
            || list_filter([21, 29, 34, 41, 49, 51], lambda p: texts[p] <> '' AND times[p] IS NULL)
            || list_filter([137], lambda p: texts[p] <> '' AND floats[p] IS NULL)) END AS bad_position
    FROM parsed)
SELECT message_id,
    CASE WHEN field_count = 0 THEN 'empty' WHEN field_count <> 162 THEN 'field_count' ELSE 'bad_value' END
        AS reason,
    field_count, bad_position, raw_line
FROM checked WHERE field_count <> 162 OR bad_position IS NOT NULL
