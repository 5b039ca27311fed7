-- uses: inspections_cleaned
-- One cleaned row per restaurant visit.
SELECT camis, dba, boro, zipcode, cuisine_description, inspection_date, is_critical, score, grade,
       grade_date, violation_description, inspection_type, bbl
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY camis, inspection_date
    ORDER BY grade_date DESC NULLS LAST, is_critical DESC NULLS LAST,
             dba ASC NULLS LAST, boro ASC NULLS LAST, zipcode ASC NULLS LAST,
             cuisine_description ASC NULLS LAST, score ASC NULLS LAST, grade ASC NULLS LAST,
             violation_description ASC NULLS LAST, inspection_type ASC NULLS LAST, bbl ASC NULLS LAST
  ) AS rn
  FROM inspections_cleaned
) ranked
WHERE rn = 1
