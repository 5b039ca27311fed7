-- uses: latest_per_visit
-- Kaplan-Meier curve per borough of the days from a poor visit to the next one.
SELECT * FROM (
WITH visits AS (
  SELECT camis, boro, inspection_date AS day, score >= 28 AS poor
  FROM latest_per_visit
  WHERE score IS NOT NULL AND inspection_date >= DATE '2015-01-01'
),
followed AS (
  SELECT a.camis, a.boro AS borough, a.day, min(b.day) FILTER (WHERE b.poor) AS next_poor, max(b.day) AS last_visit
  FROM visits a JOIN visits b ON a.camis = b.camis AND b.day > a.day
  WHERE a.poor AND a.boro IS NOT NULL
  GROUP BY ALL
),
spells AS (
  SELECT borough, next_poor IS NOT NULL AS ended,
         CAST(date_diff('day', day, coalesce(next_poor, last_visit)) AS INTEGER) AS days
  FROM followed
)
SELECT borough, days, at_risk, poor, share_waiting
FROM (
  SELECT ends.borough, ends.days, count(*) AS at_risk, ends.poor,
         product(1 - ends.poor / count(*)) OVER (PARTITION BY ends.borough ORDER BY ends.days) AS share_waiting
  FROM (SELECT borough, days, count(*) AS poor FROM spells WHERE ended GROUP BY borough, days) ends
  JOIN spells ON spells.borough = ends.borough AND spells.days >= ends.days
  GROUP BY ends.borough, ends.days, ends.poor
) curve
) result
