-- uses: analysis_data
-- Restaurants holding an A, B or C at each month's end, found anew for every month.
SELECT month_end, borough,
       count(*) FILTER (grade = 'A') AS grade_a,
       count(*) FILTER (grade = 'B') AS grade_b,
       count(*) FILTER (grade = 'C') AS grade_c,
       count(*) FILTER (grade = 'A') / count(*) AS share_a
FROM (
  SELECT m.month_end, d.borough, d.grade
  FROM (
    SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(inspection_date)),
                                                max(inspection_date), INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM analysis_data WHERE grade IN ('A', 'B', 'C') AND borough IS NOT NULL
  ) m
  JOIN analysis_data d
    ON d.inspection_date <= m.month_end AND d.grade IN ('A', 'B', 'C') AND d.borough IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY m.month_end, d.camis
    ORDER BY d.inspection_date DESC, d.grade_date DESC NULLS LAST, d.grade, d.borough) = 1
)
GROUP BY month_end, borough
