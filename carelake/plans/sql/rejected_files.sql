SELECT source_file, first(source_system) AS source_system, max(ingestion_timestamp) AS loaded_at, count(*) AS rows
FROM landed
WHERE NOT (lower(source_file) LIKE '%.csv' OR lower(source_file) LIKE '%.json')
GROUP BY source_file
