-- uses: analysis_data
-- Outcomes per assessed property value band.
SELECT CASE WHEN property_value < 100000 THEN '$0-100K'
            WHEN property_value < 500000 THEN '$100K-500K'
            WHEN property_value < 1000000 THEN '$500K-1M'
            WHEN property_value < 5000000 THEN '$1M-5M'
            ELSE '$5M+' END AS property_value_range,
       count(DISTINCT camis) AS num_restaurants,
       count(*) AS total_inspections,
       avg(score) AS avg_score,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS critical_rate,
       avg(CASE WHEN grade = 'A' THEN 1 ELSE 0 END) AS grade_a_rate,
       stddev_samp(score) AS score_volatility
FROM analysis_data
WHERE property_value IS NOT NULL
GROUP BY 1
