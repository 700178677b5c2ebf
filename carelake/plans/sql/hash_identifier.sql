SELECT *, sha256(patient_id) AS patient_id_hash FROM silver
