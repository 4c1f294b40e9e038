-- uses: records.files, calls
SELECT dn, count(*) AS estimated_calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM calls WHERE dn NOT IN ('', '0') GROUP BY dn QUALIFY estimated_calls * 500 >= total_calls
