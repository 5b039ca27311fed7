-- uses: borough_comparison
-- One row per borough and letter grade with the grade's share of rows.
SELECT borough, array_to_string(list_transform(regexp_extract_all(borough, '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), '') AS borough_label, 'A' AS grade, grade_a_pct AS share FROM borough_comparison
UNION ALL
SELECT borough, array_to_string(list_transform(regexp_extract_all(borough, '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), ''), 'B', grade_b_pct FROM borough_comparison
UNION ALL
SELECT borough, array_to_string(list_transform(regexp_extract_all(borough, '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), ''), 'C', grade_c_pct FROM borough_comparison
