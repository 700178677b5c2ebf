SELECT record_id, source_file, '[REDACTED]' AS name, gender, department, diagnosis_code, admission_date,
       '[REDACTED]' AS blood_pressure, cost, readmitted, ingestion_timestamp, source_system, ingestion_date,
       sha256(patient_id) AS patient_id_hash,
       CAST(CAST(floor(age / 5) * 5 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 5) * 5 + 4 AS BIGINT) AS VARCHAR) AS age_range
FROM silver
