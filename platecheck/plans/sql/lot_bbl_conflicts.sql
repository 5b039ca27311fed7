-- uses: distinct_lots
-- Lot ids carrying more than one distinct lot record.
SELECT bbl, count(*) AS versions, min(assesstot) AS min_assesstot, max(assesstot) AS max_assesstot,
       count(DISTINCT yearbuilt) AS distinct_yearbuilt
FROM distinct_lots
WHERE bbl > 0
GROUP BY bbl
HAVING count(*) >= 2
