-- uses: analysis_data
-- Outcomes per postal code.
SELECT zipcode, count(DISTINCT camis) AS num_restaurants, count(*) AS num_rows, avg(score) AS avg_score, avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate, avg(CASE WHEN grade = 'A' THEN 1 ELSE 0 END) AS grade_a_rate
FROM analysis_data
WHERE zipcode IS NOT NULL
GROUP BY zipcode
