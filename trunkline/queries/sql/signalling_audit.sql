-- uses: records.files, calls
WITH timed AS (
    SELECT *, list_filter([i_iam_t, i_acm_t, i_anm_t, i_rel_t], lambda t: t IS NOT NULL) AS known FROM calls)
SELECT i_cce_id, count(*) AS calls,
    count(*) FILTER (i_iam_t IS NULL OR i_rel_t IS NULL) AS missing_times,
    count(*) FILTER (known <> list_sort(known)) AS out_of_order,
    count(*) FILTER (call_status = 'S' AND i_anm_t IS NULL OR call_status = 'U' AND i_anm_t IS NOT NULL)
        AS answer_mismatch,
    count(*) FILTER (call_duration_cust < 0) AS negative_duration,
    count(*) FILTER (abs(call_duration_cust::DOUBLE - date_diff('microsecond', i_anm_t, i_rel_t) / 1e6) > 1)
        AS duration_mismatch
FROM timed GROUP BY 1
