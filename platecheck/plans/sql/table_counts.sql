-- uses: distinct_inspections, distinct_lots, prepare_joined_names, inspections_cleaned, lots_cleaned, analysis_data
-- Row counts of every stage table.
SELECT 'inspections' AS table_name, count(*) AS row_count FROM distinct_inspections
UNION ALL SELECT 'lots', count(*) FROM distinct_lots
UNION ALL SELECT 'joined_names', count(*) FROM prepare_joined_names
UNION ALL SELECT 'inspections_cleaned', count(*) FROM inspections_cleaned
UNION ALL SELECT 'lots_cleaned', count(*) FROM lots_cleaned
UNION ALL SELECT 'analysis_data', count(*) FROM analysis_data
