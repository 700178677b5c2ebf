SELECT msg_offset, patient_id, age, gender, department, cost, diagnosis_code, timestamp, ingestion_timestamp
FROM decoded
