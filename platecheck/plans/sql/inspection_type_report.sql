-- uses: analysis_data
-- Outcomes per kind of visit.
SELECT inspection_type,
       count(*) AS num_rows,
       count(DISTINCT (camis, inspection_date)) AS visits,
       avg(score) AS avg_score,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate
FROM analysis_data
GROUP BY inspection_type
