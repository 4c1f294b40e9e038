-- uses: records.files, calls
SELECT i_tg_id,
    row_number() OVER (PARTITION BY i_tg_id ORDER BY count(*) DESC, orig_number)::INTEGER AS caller_rank,
    orig_number, count(*) AS calls, count(*) FILTER (call_status = 'S') AS answers,
    count(*) FILTER (call_status = 'S' AND coalesce(call_duration_cust, 0) <= 6) AS short_answers,
    count(DISTINCT nullif(dn, '')) AS distinct_dialled
FROM calls WHERE orig_number <> '0' GROUP BY i_tg_id, orig_number QUALIFY caller_rank <= 10
