-- uses: analysis_data
-- Names shared by several restaurant ids.
SELECT restaurant_name,
       count(DISTINCT camis) AS locations,
       count(*) AS num_rows,
       avg(score) AS avg_score,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate,
       avg(CASE WHEN grade = 'A' THEN 1 ELSE 0 END) AS grade_a_rate
FROM analysis_data
GROUP BY restaurant_name
HAVING count(DISTINCT camis) >= 2
