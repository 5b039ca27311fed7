-- uses: restaurant_stats
-- Restaurants per anomaly type, Normal included.
SELECT anomaly_type, count(*) AS num_restaurants, avg(critical_rate) AS avg_critical_rate
FROM restaurant_stats
GROUP BY anomaly_type
