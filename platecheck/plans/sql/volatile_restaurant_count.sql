-- uses: top_anomalies
-- High-volatility restaurants within the capped anomaly list.
SELECT count FROM (
  SELECT count(*) FILTER (WHERE anomaly_type = 'High Score Volatility') AS count FROM top_anomalies
) c
WHERE count > 0
