-- uses: analysis_data
-- Boroughs compared by size, scores, critical rate and grade shares.
SELECT borough,
       count(DISTINCT camis) AS num_restaurants,
       count(*) AS total_inspections,
       avg(score) AS avg_score,
       median(score) AS median_score,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_violation_rate,
       avg(CASE WHEN grade = 'A' THEN 1 ELSE 0 END) AS grade_a_pct,
       avg(CASE WHEN grade = 'B' THEN 1 ELSE 0 END) AS grade_b_pct,
       avg(CASE WHEN grade = 'C' THEN 1 ELSE 0 END) AS grade_c_pct,
       count(DISTINCT CASE WHEN is_critical = 1 THEN camis END) AS restaurants_with_critical_violations
FROM analysis_data
WHERE borough IS NOT NULL
GROUP BY borough
