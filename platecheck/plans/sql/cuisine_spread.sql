-- uses: cuisine_performance
-- Cuisines with the highest and lowest mean score.
SELECT upper((SELECT cuisine FROM cuisine_performance WHERE avg_score IS NOT NULL ORDER BY avg_score DESC, cuisine ASC LIMIT 1)) AS highest_cuisine,
       upper((SELECT cuisine FROM cuisine_performance WHERE avg_score IS NOT NULL ORDER BY avg_score ASC, cuisine ASC LIMIT 1)) AS lowest_cuisine,
       max(avg_score) - min(avg_score) AS gap
FROM cuisine_performance
WHERE avg_score IS NOT NULL
HAVING count(*) > 0
