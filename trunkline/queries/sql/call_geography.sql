-- uses: records.files, calls, prefixes, places
SELECT cdr_seq, call_class, term_number, matched_prefix, coalesce(geo_id, 0) AS geo_id, latitude, longitude
FROM calls JOIN places USING (call_class, term_number) LEFT JOIN geography_dim USING (geo_id)
