-- uses: analysis_data
-- Restaurants with at least five rows, with their anomaly type.
SELECT *,
       CASE WHEN score_std_dev > 10 THEN 'High Score Volatility'
            WHEN critical_rate > 0.5 THEN 'Frequent Critical Violations'
            WHEN avg_score > 50 THEN 'Consistently Poor Scores'
            WHEN score_range > 40 THEN 'Extreme Score Swings'
            ELSE 'Normal' END AS anomaly_type
FROM (
  SELECT camis, restaurant_name, borough, cuisine_description,
         count(*) AS num_inspections,
         avg(score) AS avg_score,
         stddev_samp(score) AS score_std_dev,
         CAST(max(score) - min(score) AS INTEGER) AS score_range,
         avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate,
         min(inspection_date) AS first_inspection,
         max(inspection_date) AS last_inspection
  FROM analysis_data
  GROUP BY camis, restaurant_name, borough, cuisine_description
  HAVING count(*) >= 5
) stats
