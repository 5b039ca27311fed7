-- uses: yearly_trends
-- Whether mean scores improved from the first to the last year.
SELECT CASE WHEN last_score < first_score THEN 'IMPROVING' ELSE 'WORSENING' END AS direction,
       abs(last_score - first_score) AS change,
       CAST(first_year AS INTEGER) AS first_year
FROM (
  SELECT (SELECT avg_score FROM yearly_trends ORDER BY inspection_year ASC LIMIT 1) AS first_score,
         (SELECT avg_score FROM yearly_trends ORDER BY inspection_year DESC LIMIT 1) AS last_score,
         (SELECT min(inspection_year) FROM yearly_trends) AS first_year,
         (SELECT count(*) FROM yearly_trends) AS years
) t
WHERE years >= 2
