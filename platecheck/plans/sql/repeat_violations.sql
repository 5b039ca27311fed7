-- uses: analysis_data
-- Violations cited again at a restaurant's next visit.
SELECT c.camis, c.violation_description, count(*) AS repeats,
       min(c.inspection_date) AS first_repeat, max(c.inspection_date) AS last_repeat
FROM (
  SELECT DISTINCT a.camis, a.inspection_date, a.violation_description, v.visit_no
  FROM analysis_data a
  JOIN (
    SELECT camis, inspection_date,
           row_number() OVER (PARTITION BY camis ORDER BY inspection_date) AS visit_no
    FROM (SELECT DISTINCT camis, inspection_date FROM analysis_data) d
  ) v ON a.camis = v.camis AND a.inspection_date = v.inspection_date
  WHERE a.violation_description IS NOT NULL
) c
JOIN (
  SELECT DISTINCT a.camis, a.violation_description, v.visit_no
  FROM analysis_data a
  JOIN (
    SELECT camis, inspection_date,
           row_number() OVER (PARTITION BY camis ORDER BY inspection_date) AS visit_no
    FROM (SELECT DISTINCT camis, inspection_date FROM analysis_data) d
  ) v ON a.camis = v.camis AND a.inspection_date = v.inspection_date
  WHERE a.violation_description IS NOT NULL
) p ON c.camis = p.camis AND c.violation_description = p.violation_description
   AND c.visit_no = p.visit_no + 1
GROUP BY c.camis, c.violation_description
