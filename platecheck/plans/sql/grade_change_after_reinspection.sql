-- uses: analysis_data_visits
-- Grade changes from one graded visit to the next, per borough and year.
SELECT borough, inspection_year,
       CASE WHEN grade < previous_grade THEN 'improved'
            WHEN grade > previous_grade THEN 'worsened'
            ELSE 'same' END AS change,
       count(*) AS num_visits
FROM (
  SELECT borough, inspection_year, grade,
         lag(grade) OVER (PARTITION BY camis ORDER BY inspection_date) AS previous_grade
  FROM (
    SELECT DISTINCT camis, borough, inspection_date, inspection_year, grade
    FROM analysis_data_visits
    WHERE grade IN ('A', 'B', 'C')
  ) graded
) paired
WHERE previous_grade IS NOT NULL
GROUP BY 1, 2, 3
