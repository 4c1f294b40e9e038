WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), grams AS (
    SELECT *, lag(one) OVER in_text || ' ' || one AS two, lag(one, 2) OVER in_text || ' ' || two AS three
    FROM (SELECT doc_id, unnest(words) AS one, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS other_words,
        count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS ones,
        count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS twos,
        count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS threes
    FROM grams
), scored AS (
    SELECT doc_id, ones, [ones, twos, threes][least(place, 3)] AS longest, CASE
        WHEN threes > 0 THEN threes / lag(twos) OVER in_text
        WHEN twos > 0 THEN twos / lag(ones) OVER in_text * pow(0.4, least(place, 3) - 2)
        ELSE (ones + 1) / (other_words + 1) * pow(0.4, least(place, 3) - 1) END AS score
    FROM counted
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(score) AS n_words,
    coalesce(sum(log10(score)), 0) AS log10_score,
    count(*) FILTER (longest > 0) AS n_full_matches,
    count(*) FILTER (ones = 0) AS n_unknown_words,
    pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
