-- uses: yearly_trends
-- Yearly trends with the direction drawn on the chart.
SELECT y.*,
       CASE WHEN (SELECT avg_score FROM yearly_trends ORDER BY inspection_year DESC LIMIT 1)
               < (SELECT avg_score FROM yearly_trends ORDER BY inspection_year ASC LIMIT 1)
            THEN 'IMPROVING' ELSE 'DECLINING' END AS trend
FROM yearly_trends y
