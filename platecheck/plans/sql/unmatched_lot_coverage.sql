-- uses: inspections_cleaned, lots_cleaned
-- Per borough, inspection rows without a lot id or without a matching lot.
SELECT boro,
       count(*) AS num_rows,
       count(bbl) AS rows_with_bbl,
       count(*) FILTER (WHERE bbl IN (SELECT bbl FROM lots_cleaned)) AS rows_matched,
       count(*) FILTER (WHERE bbl IN (SELECT bbl FROM lots_cleaned)) / count(*) AS match_rate
FROM inspections_cleaned
WHERE inspection_date >= DATE '2015-01-01'
GROUP BY boro
