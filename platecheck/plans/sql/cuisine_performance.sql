-- uses: analysis_data
-- Cuisines with at least twenty restaurants.
SELECT cuisine_description AS cuisine,
       count(DISTINCT camis) AS num_restaurants,
       count(*) AS total_inspections,
       avg(score) AS avg_score,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_violation_rate,
       avg(CASE WHEN grade = 'A' THEN 1 ELSE 0 END) AS grade_a_rate,
       avg(CASE WHEN grade = 'B' THEN 1 ELSE 0 END) AS grade_b_rate,
       avg(CASE WHEN grade = 'C' THEN 1 ELSE 0 END) AS grade_c_rate,
       stddev_samp(score) AS score_std_dev
FROM analysis_data
WHERE cuisine_description IS NOT NULL
GROUP BY cuisine_description
HAVING count(DISTINCT camis) >= 20
