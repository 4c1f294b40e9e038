WITH probes AS (
    SELECT call_class, number,
        CASE WHEN call_class = 'international' THEN number
             WHEN length(number) = 11 AND starts_with(number, '1') THEN substr(number, 2, 6)
             WHEN length(number) = 10 AND NOT starts_with(number, '1') THEN substr(number, 1, 6)
             ELSE '0' END AS probe
    FROM (SELECT DISTINCT call_class, unnest([orig_number, term_number]) AS number FROM calls)),
cuts AS (SELECT *, left(probe, unnest(range(1, length(probe) + 1))) AS cut FROM probes)
SELECT cuts.call_class, number, number AS term_number, probe,
    arg_max(dial_prefix, length(dial_prefix)) AS matched_prefix,
    arg_max(geo_id, length(dial_prefix)) AS geo_id
FROM cuts
LEFT JOIN prefixes ON prefixes.call_class = cuts.call_class
    AND dial_prefix = CASE WHEN length(probe) >= 2 THEN cut END
GROUP BY cuts.call_class, number, probe
