-- uses: parsed, records.messages, calls
WITH tried AS (
    SELECT orig_number, dn, i_iam_t, bool_or(call_status = 'S') AS answered
    FROM calls WHERE i_iam_t IS NOT NULL AND orig_number <> '0' AND dn <> '0' GROUP BY ALL),
marked AS (
    SELECT *, i_iam_t > lag(i_iam_t) OVER (PARTITION BY orig_number, dn ORDER BY i_iam_t) + INTERVAL 5 MINUTE
        AS after_gap
    FROM tried),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY orig_number, dn ORDER BY i_iam_t) AS session_no
    FROM marked)
SELECT orig_number, dn, min(i_iam_t) AS first_try, max(i_iam_t) AS last_try, count(*) AS tries,
    count(*) FILTER (answered) AS answers
FROM numbered GROUP BY orig_number, dn, session_no HAVING count(*) >= 2
