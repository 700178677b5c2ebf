SELECT patient_id, department, diagnosis_code, age, cost, cost_zscore
FROM zscored WHERE cost_is_anomaly
ORDER BY abs(cost_zscore) DESC, patient_id ASC
LIMIT 100
