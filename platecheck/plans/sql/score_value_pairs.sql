-- uses: analysis_data
-- Log10 of assessed value and score of analysis rows that have both.
SELECT borough, log10(property_value) AS x, CAST(score AS DOUBLE) AS y
FROM analysis_data
WHERE borough IS NOT NULL AND score IS NOT NULL AND property_value IS NOT NULL
