-- uses: inspections_cleaned, lots_cleaned
-- The analysis table at violation grain.
SELECT i.camis, i.dba AS restaurant_name, i.boro AS borough, i.zipcode, i.cuisine_description,
       l.assesstot AS property_value, l.yearbuilt AS year_built, l.retailarea, l.policeprct,
       i.inspection_date, i.is_critical, i.score, i.grade, i.grade_date, i.inspection_type,
       CAST(year(i.inspection_date) AS INTEGER) AS inspection_year,
       CAST(month(i.inspection_date) AS INTEGER) AS inspection_month,
       i.violation_description,
       CASE WHEN i.score < 14 THEN 'A (0-13)' WHEN i.score < 28 THEN 'B (14-27)'
            WHEN i.score >= 28 THEN 'C (28+)' ELSE 'UNKNOWN' END AS score_category,
       CASE WHEN l.yearbuilt IS NULL THEN NULL
            WHEN date_diff('day', make_date(l.yearbuilt, 1, 1), i.inspection_date) < 0 THEN 0.0
            ELSE CAST(date_diff('day', make_date(l.yearbuilt, 1, 1), i.inspection_date) AS DOUBLE) / 365
       END AS building_age_at_inspection
FROM inspections_cleaned i
LEFT JOIN lots_cleaned l ON i.bbl = l.bbl
WHERE i.inspection_date >= DATE '2015-01-01'
