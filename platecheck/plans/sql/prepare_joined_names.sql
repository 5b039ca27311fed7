-- uses: distinct_inspections, distinct_lots
-- Newest assessed-lot join row per restaurant name, from the full fan-out.
SELECT camis, dba, boro, zipcode, cuisine_description, inspection_date, critical_flag, score, grade,
       grade_date, violation_code, violation_description, inspection_type, bbl, lot_zipcode, borough,
       assesstot, yearbuilt, sanitboro, policeprct, comarea, retailarea, unitstotal
FROM (
  SELECT i.*, l.zipcode AS lot_zipcode, l.borough, l.assesstot, l.yearbuilt, l.sanitboro, l.policeprct,
         l.comarea, l.retailarea, l.unitstotal,
         row_number() OVER (
           PARTITION BY i.dba
           ORDER BY i.inspection_date DESC NULLS LAST, i.camis ASC NULLS LAST, i.boro ASC NULLS LAST,
                    i.zipcode ASC NULLS LAST, i.cuisine_description ASC NULLS LAST,
                    i.critical_flag ASC NULLS LAST, i.score ASC NULLS LAST, i.grade ASC NULLS LAST,
                    i.grade_date ASC NULLS LAST, i.violation_code ASC NULLS LAST,
                    i.violation_description ASC NULLS LAST, i.inspection_type ASC NULLS LAST,
                    i.bbl ASC NULLS LAST, l.zipcode ASC NULLS LAST, l.borough ASC NULLS LAST,
                    l.assesstot ASC NULLS LAST, l.yearbuilt ASC NULLS LAST, l.sanitboro ASC NULLS LAST,
                    l.policeprct ASC NULLS LAST, l.comarea ASC NULLS LAST, l.retailarea ASC NULLS LAST,
                    l.unitstotal ASC NULLS LAST
         ) AS rn
  FROM distinct_inspections i
  JOIN distinct_lots l ON i.bbl = l.bbl
  WHERE l.assesstot IS NOT NULL
) ranked
WHERE rn = 1
