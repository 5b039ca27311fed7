-- uses: analysis_data
-- Each visit's score beside the previous visit's.
SELECT camis, inspection_date, score, previous_date, previous_score,
       score - previous_score AS score_change,
       CAST(date_diff('day', previous_date, inspection_date) AS INTEGER) AS days_since_previous
FROM (
  SELECT camis, inspection_date, score,
         lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS previous_date,
         lag(score) OVER (PARTITION BY camis ORDER BY inspection_date) AS previous_score
  FROM (
    SELECT camis, inspection_date, max(score) AS score
    FROM analysis_data
    WHERE score IS NOT NULL
    GROUP BY camis, inspection_date
  ) visits
) history
