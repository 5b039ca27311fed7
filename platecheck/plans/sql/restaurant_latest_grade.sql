-- uses: analysis_data
-- Each restaurant's most recent letter grade.
SELECT camis, grade, inspection_date, grade_date
FROM (
  SELECT camis, grade, inspection_date, grade_date,
         row_number() OVER (PARTITION BY camis ORDER BY inspection_date DESC NULLS LAST,
                            grade_date DESC NULLS LAST, grade ASC NULLS LAST) AS rn
  FROM analysis_data
  WHERE grade IN ('A', 'B', 'C')
) ranked
WHERE rn = 1
