-- uses: analysis_data
-- Outcomes per police precinct of the lot.
SELECT policeprct, count(DISTINCT camis) AS num_restaurants, count(*) AS num_rows, avg(score) AS avg_score, avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate, avg(retailarea) AS mean_retailarea
FROM analysis_data
WHERE policeprct IS NOT NULL
GROUP BY policeprct
