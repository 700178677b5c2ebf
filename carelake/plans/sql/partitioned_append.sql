SELECT * FROM landed WHERE ingestion_timestamp < TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT * FROM landed
