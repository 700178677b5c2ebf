SELECT record_id, source_file, patient_id, name, age, gender, department, diagnosis_code, admission_date,
       blood_pressure, cost, readmitted, ingestion_timestamp, source_system, ingestion_date
FROM landed
