-- Distinct landing rows that cleaning drops or blanks, by rule.
WITH distinct_inspections AS (SELECT DISTINCT * FROM inspections),
distinct_lots AS (SELECT DISTINCT * FROM lots)
SELECT 'inspections' AS table_name, 'missing_camis' AS rule, 'dropped' AS effect, count(*) FILTER (WHERE camis IS NULL) AS num_rows,
       count(*) FILTER (WHERE camis IS NULL) / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'inspections' AS table_name, 'missing_dba' AS rule, 'dropped' AS effect, count(*) FILTER (WHERE dba IS NULL) AS num_rows,
       count(*) FILTER (WHERE dba IS NULL) / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'inspections' AS table_name, 'missing_inspection_date' AS rule, 'dropped' AS effect, count(*) FILTER (WHERE inspection_date IS NULL) AS num_rows,
       count(*) FILTER (WHERE inspection_date IS NULL) / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'inspections' AS table_name, 'missing_score' AS rule, 'dropped' AS effect, count(*) FILTER (WHERE score IS NULL) AS num_rows,
       count(*) FILTER (WHERE score IS NULL) / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'inspections' AS table_name, 'before_2015' AS rule, 'dropped' AS effect, count(*) FILTER (WHERE inspection_date < DATE '2015-01-01') AS num_rows,
       count(*) FILTER (WHERE inspection_date < DATE '2015-01-01') / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'inspections' AS table_name, 'negative_score' AS rule, 'blanked' AS effect, count(*) FILTER (WHERE score < 0) AS num_rows,
       count(*) FILTER (WHERE score < 0) / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'inspections' AS table_name, 'unknown_critical_flag' AS rule, 'blanked' AS effect, count(*) FILTER (WHERE critical_flag <> 'Critical' AND critical_flag <> 'Not Critical') AS num_rows,
       count(*) FILTER (WHERE critical_flag <> 'Critical' AND critical_flag <> 'Not Critical') / nullif(count(*), 0) AS share FROM distinct_inspections
UNION ALL
SELECT 'lots' AS table_name, 'bad_bbl' AS rule, 'dropped' AS effect, count(*) FILTER (WHERE bbl IS NULL OR bbl <= 0) AS num_rows,
       count(*) FILTER (WHERE bbl IS NULL OR bbl <= 0) / nullif(count(*), 0) AS share FROM distinct_lots
UNION ALL
SELECT 'lots' AS table_name, 'bad_assesstot' AS rule, 'blanked' AS effect, count(*) FILTER (WHERE assesstot <= 0) AS num_rows,
       count(*) FILTER (WHERE assesstot <= 0) / nullif(count(*), 0) AS share FROM distinct_lots
UNION ALL
SELECT 'lots' AS table_name, 'bad_yearbuilt' AS rule, 'blanked' AS effect, count(*) FILTER (WHERE yearbuilt <= 1800 OR yearbuilt > 2025) AS num_rows,
       count(*) FILTER (WHERE yearbuilt <= 1800 OR yearbuilt > 2025) / nullif(count(*), 0) AS share FROM distinct_lots
