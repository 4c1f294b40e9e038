-- uses: parsed, records.messages, calls
WITH national AS (
    SELECT message_id, call_status, i_iam_t, right(cpn, 10) AS caller, right(dn, 10) AS callee
    FROM calls
    WHERE regexp_full_match(cpn, '1?[0-9]{10}') AND regexp_full_match(dn, '1?[0-9]{10}') AND caller <> callee)
SELECT a.message_id AS missed_message_id, b.message_id AS return_message_id, a.caller, a.callee,
    a.i_iam_t AS missed_at, b.i_iam_t AS returned_at, b.call_status = 'S' AS return_answered
FROM national AS a JOIN national AS b ON a.caller = b.callee AND a.callee = b.caller
WHERE a.call_status = 'U' AND b.i_iam_t > a.i_iam_t AND b.i_iam_t <= a.i_iam_t + INTERVAL 10 MINUTE
