-- uses: borough_comparison
-- Boroughs ranked three ways.
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY sort_value ASC, borough ASC) AS INTEGER) AS rank,
       borough, array_to_string(list_transform(regexp_extract_all(borough, '(\p{L}+|\P{L}+)'), lambda t: CASE WHEN regexp_matches(t, '^\p{L}') THEN upper(substring(t, 1, 1)) || lower(substring(t, 2)) ELSE t END), '') AS borough_label, value
FROM (
  SELECT 'avg_score' AS metric, borough, avg_score AS value, avg_score AS sort_value FROM borough_comparison
  UNION ALL
  SELECT 'critical_pct', borough, critical_violation_rate * 100, -(critical_violation_rate * 100) FROM borough_comparison
  UNION ALL
  SELECT 'num_restaurants', borough, CAST(num_restaurants AS DOUBLE), -CAST(num_restaurants AS DOUBLE) FROM borough_comparison
) metrics
