-- uses: analysis_data
-- Outcomes per borough and calendar month.
SELECT borough, inspection_year, inspection_month, count(DISTINCT camis) AS num_restaurants, count(*) AS num_rows, avg(score) AS avg_score, avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate
FROM analysis_data
WHERE borough IS NOT NULL
GROUP BY borough, inspection_year, inspection_month
