WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), measured AS (
    SELECT doc_id, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars,
        len(regexp_extract_all(line, '[#*$%&|<>]')) AS symbols,
        len(regexp_extract_all(line, '[!?]')) AS shouts,
        len(regexp_extract_all(line, '\s[|»›>•·/](\s|$)')) AS separators,
        row_number() OVER (PARTITION BY doc_id, line ORDER BY place) > 1 AND words > 0 AS repeated
    FROM lines
), judged AS (
    SELECT *, CASE
        WHEN separators > 0 AND words - separators <= 3 * (separators + 1) OR regexp_matches(line,
            '(?i)^[^\pL\pN]*(home|menu|search|(next|previous)( page| post| article)?|back to top'
            || '|skip to (main )?content|(read|show|load) more|(log|sign) ?(in|out|up))[^\pL\pN.]*$')
            THEN 'navigation'
        WHEN repeated OR words <= 30 AND regexp_matches(line,
            '(?i)\b(all rights reserved|(privacy|cookie) policy|terms (of use|of service|and conditions)'
            || '|uses? (of )?cookies|enable javascript|subscribe to our newsletter|lorem ipsum)\b')
            THEN 'boilerplate'
        WHEN words > 0 AND (symbols + shouts > greatest(1, words / 2)
            OR NOT regexp_matches(line, '[.!?…؟।]["''”’»)\]]*(\s|$)|[。！？]|[:;]\s*$'))
            THEN 'punctuation'
        ELSE 'stays' END AS fate
    FROM measured
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase, count(*) OVER eight AS width
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents))
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 8)) AS covered
        FROM (SELECT * FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
)
SELECT doc_id,
    sum(words)::BIGINT AS n_words,
    sum(chars)::BIGINT AS word_chars,
    sum(symbols)::BIGINT AS n_symbols,
    count(*) FILTER (repeated) AS n_dup_lines,
    coalesce(any_value(repeat_words), 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 2 * sum(IF(fate = 'stays', 0, chars)) <= word_chars AS kept,
    count(*) FILTER (fate = 'navigation') AS n_navigation_lines,
    count(*) FILTER (fate = 'boilerplate') AS n_boilerplate_lines,
    count(*) FILTER (fate = 'punctuation') AS n_punctuation_lines,
    sum(IF(fate = 'stays', 0, chars)) / greatest(word_chars, 1) AS lost_share,
    IF(bool_or(text IS NULL), NULL, greatest(sum(IF(fate = 'stays', length(line) + 1, 0)) - 1, 0))::INT AS clean_chars
FROM judged JOIN documents USING (doc_id) LEFT JOIN repeats USING (doc_id)
GROUP BY doc_id
