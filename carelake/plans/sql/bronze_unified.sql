SELECT record_id, source_file, patient_id, name, age, gender, department, diagnosis_code, admission_date,
       blood_pressure, cost, readmitted, ingestion_timestamp, source_system, ingestion_date,
       CAST(NULL AS BIGINT) AS msg_offset, CAST(NULL AS VARCHAR) AS timestamp
FROM bronze
UNION ALL
SELECT NULL, NULL, patient_id, NULL, age, gender, department, diagnosis_code, NULL, NULL, cost, NULL,
       ingestion_timestamp, source_system, ingestion_date, msg_offset, timestamp
FROM stream_bronze
