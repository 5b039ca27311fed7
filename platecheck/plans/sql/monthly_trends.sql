-- uses: analysis_data
-- Rows, mean score, critical rate and restaurants per calendar month.
SELECT inspection_year, inspection_month,
       count(*) AS num_inspections,
       avg(score) AS avg_score,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate,
       count(DISTINCT camis) AS num_restaurants_inspected
FROM analysis_data
GROUP BY inspection_year, inspection_month
