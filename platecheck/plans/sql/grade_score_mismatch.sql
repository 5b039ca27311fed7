-- uses: analysis_data
-- Recorded grades against the grade implied by the score.
SELECT grade, score_category,
       count(*) AS num_rows,
       count(DISTINCT camis) AS num_restaurants,
       starts_with(score_category, grade) AS agrees
FROM analysis_data
WHERE grade IN ('A', 'B', 'C')
GROUP BY grade, score_category
