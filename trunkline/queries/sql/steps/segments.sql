WITH pieces AS (SELECT call_no, string_split(early_events, '<G N="HC"')[2:] AS texts FROM calls),
cut AS (SELECT call_no, generate_subscripts(texts, 1) AS place, unnest(texts) AS text FROM pieces),
tails AS (
    SELECT call_no, place,
        CASE WHEN contains(text, 'TG="') THEN substr(text, strpos(text, 'TG="') + 4) END AS trunk_tail,
        CASE WHEN contains(text, 'Cause="') THEN substr(text, strpos(text, 'Cause="') + 7) END AS cause_tail
    FROM cut)
SELECT call_no, place,
    CASE WHEN contains(trunk_tail, '"') THEN split_part(trunk_tail, '"', 1) END AS trunk_text,
    CASE WHEN contains(cause_tail, '"') THEN split_part(cause_tail, '"', 1) END AS cause_text,
    CASE WHEN regexp_full_match(trunk_text, '[+-]?[0-9]+') THEN try_cast(trunk_text AS INTEGER) END AS trunk,
    CASE WHEN regexp_full_match(cause_text, '[+-]?[0-9]+') THEN try_cast(cause_text AS INTEGER) END AS cause
FROM tails
