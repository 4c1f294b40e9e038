SELECT
    * REPLACE (
        coalesce(i_tg_id, 0) AS i_tg_id, coalesce(i_rel_cause, 0) AS i_rel_cause,
        coalesce(e_tg_id, 0) AS e_tg_id, coalesce(e_rel_cause, 0) AS e_rel_cause),
    row_number() OVER () AS call_no,
    coalesce(nullif(cn, ''), nullif(cpn, ''), '0') AS orig_number,
    coalesce(nullif(r_lrn, ''), nullif(dn, ''), '0') AS term_number,
    CASE WHEN addr_nature = '3' THEN 'domestic' ELSE 'international' END AS call_class,
    coalesce(date_diff('millisecond', i_iam_t, coalesce(i_acm_t, e_setup_t, i_rel_t)), 0) AS i_pdd,
    coalesce(date_diff('millisecond', e_setup_t, coalesce(e_acm_t, e_rel_t)), 0) AS e_pdd
FROM records
WHERE call_status IN ('S', 'U')
