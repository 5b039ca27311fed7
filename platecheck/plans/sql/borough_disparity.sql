-- uses: borough_comparison
-- Boroughs with the highest and lowest critical rate.
SELECT upper((SELECT borough FROM borough_comparison ORDER BY critical_violation_rate DESC, borough ASC LIMIT 1)) AS highest_borough,
       upper((SELECT borough FROM borough_comparison ORDER BY critical_violation_rate ASC, borough ASC LIMIT 1)) AS lowest_borough,
       (max(critical_violation_rate) - min(critical_violation_rate)) * 100 AS gap_points
FROM borough_comparison
HAVING count(*) > 0
