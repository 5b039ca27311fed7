-- uses: analysis_data
-- Outcomes per ten-year step of building age at the visit.
SELECT CAST(10 * floor(building_age_at_inspection / 10) AS INTEGER) AS age_decade, count(DISTINCT camis) AS num_restaurants, count(*) AS num_rows, avg(score) AS avg_score, avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate
FROM analysis_data
WHERE building_age_at_inspection IS NOT NULL
GROUP BY 1
