-- uses: property_value_report
-- Mean score of the cheapest band minus that of the most valuable.
SELECT gap FROM (
  SELECT max(CASE WHEN property_value_range = '$0-100K' THEN avg_score END)
       - max(CASE WHEN property_value_range = '$5M+' THEN avg_score END) AS gap
  FROM property_value_report
) g
WHERE gap IS NOT NULL
