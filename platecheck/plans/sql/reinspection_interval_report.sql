-- uses: analysis_data_visits
-- Days from a visit scored 28 or more to the restaurant's next visit.
SELECT borough, inspection_year,
       count(*) AS poor_visits,
       count(next_visit) AS followed_up,
       avg(date_diff('day', inspection_date, next_visit)) AS avg_days_to_next,
       median(date_diff('day', inspection_date, next_visit)) AS median_days_to_next
FROM (
  SELECT *, lead(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS next_visit
  FROM (
    SELECT DISTINCT camis, borough, inspection_date, inspection_year, score
    FROM analysis_data_visits
  ) visits
) paired
WHERE score >= 28
GROUP BY borough, inspection_year
