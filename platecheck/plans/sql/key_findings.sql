-- uses: property_score_gap, borough_disparity, cuisine_spread, trend_direction, volatile_restaurant_count, most_common_violation
-- The six headline findings as one table.
SELECT 'property_score_gap' AS finding, '$0-100K' AS subject, '$5M+' AS compared_with,
       'avg_score_gap' AS metric, CAST(gap AS DOUBLE) AS value FROM property_score_gap
UNION ALL
SELECT 'borough_disparity', highest_borough, lowest_borough, 'critical_rate_gap_points', gap_points FROM borough_disparity
UNION ALL
SELECT 'cuisine_spread', highest_cuisine, lowest_cuisine, 'avg_score_gap', gap FROM cuisine_spread
UNION ALL
SELECT 'trend_direction', direction, CAST(first_year AS VARCHAR), 'avg_score_change', change FROM trend_direction
UNION ALL
SELECT 'volatile_restaurant_count', 'High Score Volatility', NULL, 'restaurants', CAST(count AS DOUBLE) FROM volatile_restaurant_count
UNION ALL
SELECT 'most_common_violation', label, NULL, 'frequency', CAST(frequency AS DOUBLE) FROM most_common_violation
