, per_record AS (
    SELECT record_id, count(DISTINCT source_file) AS files,
           arg_min_null(source_file, (ingestion_timestamp, source_file)) AS first_file,
           arg_max_null(source_file, (ingestion_timestamp, source_file)) AS latest_file,
           arg_min_null(cost, (ingestion_timestamp, source_file)) AS first_cost,
           arg_max_null(cost, (ingestion_timestamp, source_file)) AS latest_cost,
           arg_min_null(department, (ingestion_timestamp, source_file)) AS first_department,
           arg_max_null(department, (ingestion_timestamp, source_file)) AS latest_department
    FROM bronze GROUP BY record_id
)
SELECT record_id, files, first_file, latest_file, first_cost, latest_cost,
       first_cost IS DISTINCT FROM latest_cost AS cost_changed,
       first_department IS DISTINCT FROM latest_department AS department_changed
FROM per_record WHERE files > 1
