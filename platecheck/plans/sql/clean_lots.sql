-- Cleaned lot rows, as given.
SELECT lower(trim(address, ' ')) AS address, zipcode, lower(trim(borough, ' ')) AS borough,
       CASE WHEN assesstot > 0 THEN assesstot END AS assesstot,
       CASE WHEN yearbuilt > 1800 AND yearbuilt <= 2025 THEN yearbuilt END AS yearbuilt,
       sanitboro, policeprct, comarea, retailarea, unitstotal, bbl
FROM lots
WHERE bbl > 0
