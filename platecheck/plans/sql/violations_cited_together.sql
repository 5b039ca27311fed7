WITH cited AS (
  SELECT DISTINCT camis, inspection_date, violation_code AS code
  FROM inspections
  WHERE camis IS NOT NULL AND violation_code IS NOT NULL AND inspection_date >= DATE '2015-01-01'
),
visits AS (SELECT count(*) AS n FROM (SELECT DISTINCT camis, inspection_date FROM cited)),
per_code AS (SELECT code, count(*) AS n FROM cited GROUP BY code),
together AS (
  SELECT a.code AS first_code, b.code AS second_code, count(*) AS n
  FROM cited a JOIN cited b USING (camis, inspection_date)
  WHERE a.code < b.code
  GROUP BY ALL
)
SELECT first_code, second_code, f.n AS visits_first, s.n AS visits_second, t.n AS visits_together,
       t.n::DOUBLE * visits.n / (f.n::DOUBLE * s.n) AS lift
FROM together t
JOIN per_code f ON f.code = first_code
JOIN per_code s ON s.code = second_code
CROSS JOIN visits
