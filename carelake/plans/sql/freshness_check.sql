, newest AS (
    SELECT source_system, max(ingestion_timestamp) AS newest FROM bronze GROUP BY source_system
), as_of AS (SELECT max(ingestion_timestamp) AS t FROM bronze)
SELECT source_system, newest,
       (epoch_us((SELECT t FROM as_of)) - epoch_us(newest)) / 3600000000.0 AS age_hours,
       (epoch_us((SELECT t FROM as_of)) - epoch_us(newest)) / 3600000000.0 <= 24 AS is_fresh
FROM newest
