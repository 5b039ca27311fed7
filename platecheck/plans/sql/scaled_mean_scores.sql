-- uses: worst_cuisines, borough_comparison, property_value_report
-- Min-max scaled mean scores within each chart dimension.
SELECT dimension, label, avg_score,
       CASE WHEN max(avg_score) OVER (PARTITION BY dimension) <> min(avg_score) OVER (PARTITION BY dimension)
            THEN (avg_score - min(avg_score) OVER (PARTITION BY dimension))
                 / (max(avg_score) OVER (PARTITION BY dimension) - min(avg_score) OVER (PARTITION BY dimension))
       END AS scaled_score
FROM (
  SELECT 'cuisine' AS dimension, cuisine AS label, avg_score FROM worst_cuisines
  UNION ALL
  SELECT 'borough', borough, avg_score FROM borough_comparison
  UNION ALL
  SELECT 'value_band', property_value_range, avg_score FROM property_value_report
) rows
