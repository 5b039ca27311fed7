-- uses: analysis_data_visits
-- Score gaps between value bands, as they are and among similar buildings.
SELECT * FROM (
WITH visits AS (
  SELECT score, borough, cuisine_description AS cuisine, floor(building_age_at_inspection / 10) AS decade,
         CASE WHEN property_value < 100000 THEN '$0-100K'
              WHEN property_value < 500000 THEN '$100K-500K'
              WHEN property_value < 1000000 THEN '$500K-1M'
              WHEN property_value < 5000000 THEN '$1M-5M'
              ELSE '$5M+' END AS band
  FROM analysis_data_visits
  WHERE score IS NOT NULL AND property_value IS NOT NULL AND borough IS NOT NULL
    AND cuisine_description IS NOT NULL AND building_age_at_inspection IS NOT NULL
),
bands AS (SELECT DISTINCT band FROM visits),
compared AS (
  SELECT bands.band, count(*) FILTER (WHERE v.band = bands.band) AS n,
         avg(score) FILTER (WHERE v.band = bands.band) - avg(score) FILTER (WHERE v.band <> bands.band) AS gap
  FROM bands CROSS JOIN visits v
  GROUP BY bands.band, borough, cuisine, decade
),
raw AS (
  SELECT bands.band, count(*) FILTER (WHERE v.band = bands.band) AS n,
         avg(score) FILTER (WHERE v.band = bands.band) - avg(score) FILTER (WHERE v.band <> bands.band) AS gap
  FROM bands CROSS JOIN visits v
  GROUP BY bands.band
)
SELECT raw.band AS property_value_range, raw.n AS num_rows, raw.gap AS raw_gap,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.gap IS NOT NULL), 0) AS BIGINT) AS compared_rows,
       sum(c.n * c.gap) / sum(c.n) FILTER (WHERE c.gap IS NOT NULL) AS adjusted_gap
FROM raw JOIN compared c ON c.band = raw.band
GROUP BY ALL
) result
