-- Cleaned inspection rows, as given.
SELECT camis, dba, boro, zipcode,
       lower(trim(cuisine_description, ' ')) AS cuisine_description,
       inspection_date,
       CAST(CASE critical_flag WHEN 'Critical' THEN 1 WHEN 'Not Critical' THEN 0 END AS INTEGER) AS is_critical,
       CASE WHEN score >= 0 THEN score END AS score,
       upper(trim(grade, ' ')) AS grade,
       grade_date,
       lower(trim(violation_description, ' ')) AS violation_description,
       lower(trim(inspection_type, ' ')) AS inspection_type,
       bbl
FROM inspections
WHERE camis IS NOT NULL AND dba IS NOT NULL AND inspection_date IS NOT NULL AND score IS NOT NULL
