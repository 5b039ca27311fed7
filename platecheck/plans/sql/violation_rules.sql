-- Codes to expect at a visit once two or three others are cited.
WITH cited AS (
  SELECT DISTINCT camis, inspection_date, violation_code AS code
  FROM inspections
  WHERE camis IS NOT NULL AND violation_code IS NOT NULL AND inspection_date >= DATE '2015-01-01'
),
visits AS (SELECT count(*) AS n FROM (SELECT DISTINCT camis, inspection_date FROM cited)),
singles AS (SELECT code, count(*) AS n FROM cited GROUP BY code),
pairs AS (
  SELECT a.camis, a.inspection_date, a.code AS a, b.code AS b
  FROM cited a JOIN cited b ON a.camis = b.camis AND a.inspection_date = b.inspection_date AND a.code < b.code
),
triples AS (
  SELECT p.*, c.code AS c
  FROM pairs p JOIN cited c ON p.camis = c.camis AND p.inspection_date = c.inspection_date AND p.b < c.code
),
quadruples AS (
  SELECT t.*, d.code AS d
  FROM triples t JOIN cited d ON t.camis = d.camis AND t.inspection_date = d.inspection_date AND t.c < d.code
),
counted AS (
  SELECT [a, b] AS codes, count(*) AS n FROM pairs GROUP BY ALL
  UNION ALL SELECT [a, b, c], count(*) FROM triples GROUP BY ALL
  UNION ALL SELECT [a, b, c, d], count(*) FROM quadruples GROUP BY ALL
),
rules AS (
  SELECT n AS visits_all, unnest(codes) AS then_code, codes
  FROM counted CROSS JOIN (SELECT n AS total FROM visits)
  WHERE len(codes) > 2 AND n * 150 >= total
)
SELECT array_to_string(g.codes, '+') AS given_codes, then_code, g.n AS visits_given, visits_all,
       visits_all / g.n AS confidence, visits_all / g.n * visits.n / s.n AS lift
FROM rules
JOIN counted g ON g.codes = list_filter(rules.codes, lambda x: x <> then_code)
JOIN singles s ON s.code = then_code
CROSS JOIN visits
