SELECT record_id, source_file, patient_id, '[REDACTED]' AS name, age, gender, department, diagnosis_code,
       admission_date, '[REDACTED]' AS blood_pressure, cost, readmitted, ingestion_timestamp, source_system,
       ingestion_date
FROM silver
