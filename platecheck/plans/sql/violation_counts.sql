-- uses: analysis_data
-- Every violation text with its counts and its rank by frequency.
SELECT violation_description AS violation_text,
       substring(violation_description, 1, 100) AS violation_category,
       count(*) AS frequency,
       count(DISTINCT camis) AS restaurants_affected,
       avg(CASE WHEN is_critical = 1 THEN 1 ELSE 0 END) AS is_critical_rate,
       row_number() OVER (ORDER BY count(*) DESC, violation_description ASC) AS position
FROM analysis_data
WHERE violation_description IS NOT NULL
GROUP BY violation_description
