SELECT trim(upper(patient_id), ' ') AS patient_id, age, trim(upper(gender), ' ') AS gender,
       trim(upper(department), ' ') AS department, cost, trim(upper(diagnosis_code), ' ') AS diagnosis_code,
       trim(upper(timestamp), ' ') AS timestamp, ingestion_timestamp, msg_offset
FROM decoded WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trim(upper(patient_id), ' ') ORDER BY ingestion_timestamp DESC, msg_offset DESC) = 1
