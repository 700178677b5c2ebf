SELECT department, sum(patient_count) AS patients FROM gold GROUP BY department
