-- uses: analysis_data
-- Outcomes per cuisine and borough.
SELECT cuisine_description, borough, count(DISTINCT camis) AS num_restaurants, count(*) AS num_rows, avg(score) AS avg_score, avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate
FROM analysis_data
WHERE cuisine_description IS NOT NULL AND borough IS NOT NULL
GROUP BY cuisine_description, borough
