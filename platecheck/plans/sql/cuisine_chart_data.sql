-- uses: worst_cuisines
-- Chart table of the fifteen worst cuisines with min-max scaled means.
SELECT position, cuisine, cuisine_label, avg_score,
       CASE WHEN max(avg_score) OVER () <> min(avg_score) OVER ()
            THEN (avg_score - min(avg_score) OVER ()) / (max(avg_score) OVER () - min(avg_score) OVER ())
       END AS scaled_score
FROM worst_cuisines
