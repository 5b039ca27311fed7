-- uses: prepare_joined_names, analysis_data
-- Rows with an assessed value in the joined table and the analysis table.
SELECT 'joined_names' AS table_name, count(assesstot) AS with_value, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN count(assesstot) / count(*) END AS coverage
FROM prepare_joined_names
UNION ALL
SELECT 'analysis_data', count(property_value), count(*),
       CASE WHEN count(*) > 0 THEN count(property_value) / count(*) END
FROM analysis_data
