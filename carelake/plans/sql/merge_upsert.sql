, target AS (
    SELECT * FROM normalized WHERE ingestion_timestamp < TIMESTAMP '2024-07-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY patient_id
                               ORDER BY ingestion_timestamp DESC, record_id DESC, source_file DESC) = 1
), source AS (
    SELECT * FROM normalized WHERE ingestion_timestamp >= TIMESTAMP '2024-07-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY patient_id
                               ORDER BY ingestion_timestamp DESC, record_id DESC, source_file DESC) = 1
)
SELECT * FROM source
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.patient_id = t.patient_id)
