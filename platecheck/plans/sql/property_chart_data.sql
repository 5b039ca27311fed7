-- uses: property_value_report
-- The property-value chart table.
SELECT CAST(CASE property_value_range WHEN '$0-100K' THEN 1 WHEN '$100K-500K' THEN 2
            WHEN '$500K-1M' THEN 3 WHEN '$1M-5M' THEN 4 WHEN '$5M+' THEN 5 END AS INTEGER) AS position,
       property_value_range, avg_score,
       CASE WHEN max(avg_score) OVER () <> min(avg_score) OVER ()
            THEN (avg_score - min(avg_score) OVER ()) / (max(avg_score) OVER () - min(avg_score) OVER ())
       END AS scaled_score,
       critical_rate,
       critical_rate * 100 AS critical_pct,
       critical_rate > median(critical_rate) OVER () AS above_median
FROM property_value_report
