-- uses: borough_comparison
-- The borough chart table.
SELECT borough, array_to_string(list_transform(regexp_extract_all(borough, '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), '') AS borough_label, avg_score,
       CASE WHEN max(avg_score) OVER () <> min(avg_score) OVER ()
            THEN (avg_score - min(avg_score) OVER ()) / (max(avg_score) OVER () - min(avg_score) OVER ())
       END AS scaled_score,
       critical_violation_rate * 100 AS critical_pct,
       num_restaurants, grade_a_pct, grade_b_pct, grade_c_pct,
       CAST(row_number() OVER (ORDER BY avg_score ASC NULLS LAST, borough ASC) AS INTEGER) AS rank_by_score,
       CAST(row_number() OVER (ORDER BY critical_violation_rate DESC NULLS LAST, borough ASC) AS INTEGER) AS rank_by_critical,
       CAST(row_number() OVER (ORDER BY num_restaurants DESC NULLS LAST, borough ASC) AS INTEGER) AS rank_by_restaurants
FROM borough_comparison
