SELECT department, patient_id, diagnosis_code, age, cost
FROM silver
WHERE age IS NOT NULL AND cost IS NOT NULL AND NOT isnan(cost)
QUALIFY row_number() OVER (PARTITION BY department ORDER BY md5(patient_id)) <= 1000
