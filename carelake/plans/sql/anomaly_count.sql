SELECT count(*) FILTER (WHERE cost_is_anomaly) AS anomalies, count(*) AS rows FROM zscored
