-- uses: restaurant_stats
-- The 500 most critical anomalous restaurants.
SELECT * FROM restaurant_stats
WHERE anomaly_type <> 'Normal'
ORDER BY critical_rate DESC NULLS LAST, avg_score DESC NULLS LAST, camis ASC NULLS LAST,
         restaurant_name ASC NULLS LAST, borough ASC NULLS LAST, cuisine_description ASC NULLS LAST
LIMIT 500
