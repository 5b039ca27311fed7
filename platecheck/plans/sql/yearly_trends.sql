-- uses: monthly_trends
-- Monthly trends rolled up to years with unweighted monthly means.
SELECT inspection_year,
       avg(avg_score) AS avg_score,
       avg(critical_rate) AS critical_rate,
       avg(critical_rate) * 100 AS critical_pct,
       CAST(sum(num_inspections) AS BIGINT) AS num_inspections
FROM monthly_trends
GROUP BY inspection_year
