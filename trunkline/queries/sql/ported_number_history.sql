-- uses: records.files, calls
WITH seen AS (
    SELECT right(dn, 10) AS dialled_number, i_iam_t, max(r_lrn) AS r_lrn
    FROM calls
    WHERE addr_nature = '3' AND i_iam_t IS NOT NULL AND r_lrn <> '' AND regexp_full_match(dn, '1?[0-9]{10}')
    GROUP BY 1, 2),
marked AS (SELECT *, r_lrn <> lag(r_lrn) OVER (PARTITION BY dialled_number ORDER BY i_iam_t) AS moved FROM seen),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY dialled_number ORDER BY i_iam_t) AS period FROM marked)
SELECT dialled_number, min(i_iam_t) AS valid_from,
    lead(min(i_iam_t)) OVER (PARTITION BY dialled_number ORDER BY period) AS valid_to, r_lrn, count(*) AS sightings
FROM numbered GROUP BY dialled_number, period, r_lrn
