-- Shared layer definitions: landed rows -> Bronze -> Silver -> Gold, plus the run clock.
WITH RECURSIVE
landed AS (
    SELECT record_id, source_file, patient_id, name, age, gender, department, diagnosis_code,
           admission_date, blood_pressure, cost, readmitted,
           CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS ingestion_timestamp,
           source_system,
           CAST(CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS DATE) AS ingestion_date
    FROM admissions
),
bronze AS (
    SELECT * FROM landed
    WHERE lower(source_file) LIKE '%.csv' OR lower(source_file) LIKE '%.json'
),
keyed AS (
    SELECT * FROM bronze WHERE patient_id IS NOT NULL
),
normalized AS (
    SELECT record_id, trim(upper(source_file), ' ') AS source_file, trim(upper(patient_id), ' ') AS patient_id,
           trim(upper(name), ' ') AS name, age, trim(upper(gender), ' ') AS gender,
           trim(upper(department), ' ') AS department, trim(upper(diagnosis_code), ' ') AS diagnosis_code,
           admission_date, trim(upper(blood_pressure), ' ') AS blood_pressure, cost, readmitted,
           ingestion_timestamp, trim(upper(source_system), ' ') AS source_system, ingestion_date
    FROM keyed
),
silver AS (
    SELECT * FROM normalized
    QUALIFY row_number() OVER (PARTITION BY patient_id
                               ORDER BY ingestion_timestamp DESC, record_id DESC, source_file DESC) = 1
),
run_clock AS (
    SELECT max(CAST(timezone('UTC', loaded_at) AS TIMESTAMP)) AS clock FROM admissions
),
gold AS (
    SELECT department, gender, diagnosis_code,
           count(patient_id) AS patient_count, avg(age) AS avg_age,
           sum(cost) AS total_billing, avg(cost) AS avg_billing,
           max(admission_date) AS latest_admission, min(admission_date) AS earliest_admission,
           (SELECT clock FROM run_clock) AS report_generation_time
    FROM silver
    GROUP BY department, gender, diagnosis_code
),
moments AS (
    SELECT count(cost) FILTER (WHERE NOT isnan(cost)) AS n,
           avg(cost) FILTER (WHERE NOT isnan(cost)) AS mean,
           stddev_samp(cost) FILTER (WHERE NOT isnan(cost)) AS stddev
    FROM silver
),
flagged AS (
    SELECT s.*,
           CASE WHEN s.cost IS NOT NULL AND NOT isnan(s.cost) AND (SELECT stddev FROM moments) > 0
                THEN (s.cost - (SELECT mean FROM moments)) / (SELECT stddev FROM moments) END AS cost_zscore
    FROM silver s
),
zscored AS (
    SELECT *, coalesce(abs(cost_zscore) > 3.0, false) AS cost_is_anomaly FROM flagged
),
day_counts AS (
    SELECT admission_date, count(*) AS count FROM bronze WHERE admission_date IS NOT NULL GROUP BY admission_date
),
silver_rule_counts AS (
    SELECT 1 AS rule_no, 'patient_id' AS column_name, 'not_null' AS rule,
           count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM silver
    UNION ALL
    SELECT 2, 'admission_date', 'not_null', count(*) FILTER (WHERE admission_date IS NULL) FROM silver
    UNION ALL
    SELECT 3, 'age', 'between', count(*) FILTER (WHERE age < 0 OR age > 120) FROM silver
    UNION ALL
    SELECT 4, 'cost', 'between', count(*) FILTER (WHERE isnan(cost) OR cost < 0 OR cost > 1000000) FROM silver
    UNION ALL
    SELECT 5, 'gender', 'in_set', count(*) FILTER (WHERE gender NOT IN ('M', 'F', 'O')) FROM silver
    UNION ALL
    SELECT 6, 'diagnosis_code', 'in_set',
           count(*) FILTER (WHERE diagnosis_code NOT IN ('I10', 'E11.9', 'F32.9', 'M54.5', 'J06.9', 'Z00.00'))
    FROM silver
)
,
messages AS (
    SELECT msg_offset, msg_partition, topic, msg_key, msg_value,
           CAST(timezone('UTC', broker_ts) AS TIMESTAMP) AS broker_ts
    FROM admission_messages
),
message_json AS (
    SELECT msg_offset, topic, broker_ts,
           CASE WHEN json_valid(decode(msg_value)) AND json_type(decode(msg_value)) = 'OBJECT'
                THEN CAST(decode(msg_value) AS JSON) END AS j
    FROM messages
),
decoded AS (
    SELECT msg_offset,
           CASE json_type(j, '$.patient_id') WHEN 'VARCHAR' THEN j ->> '$.patient_id' WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(j, '$.patient_id') AS VARCHAR) END AS patient_id,
           CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(j ->> '$.age' AS INTEGER) IS NOT NULL THEN CAST(j ->> '$.age' AS INTEGER) END AS age,
           CASE json_type(j, '$.gender') WHEN 'VARCHAR' THEN j ->> '$.gender' WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(j, '$.gender') AS VARCHAR) END AS gender,
           CASE json_type(j, '$.department') WHEN 'VARCHAR' THEN j ->> '$.department' WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(j, '$.department') AS VARCHAR) END AS department,
           CASE WHEN json_type(j, '$.cost') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.cost' AS DOUBLE) END AS cost,
           CASE json_type(j, '$.diagnosis_code') WHEN 'VARCHAR' THEN j ->> '$.diagnosis_code' WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(j, '$.diagnosis_code') AS VARCHAR) END AS diagnosis_code,
           CASE json_type(j, '$.timestamp') WHEN 'VARCHAR' THEN j ->> '$.timestamp' WHEN 'NULL' THEN NULL
                ELSE CAST(json_extract(j, '$.timestamp') AS VARCHAR) END AS timestamp,
           broker_ts AS ingestion_timestamp, topic
    FROM message_json
),
stream_bronze AS (
    SELECT msg_offset, patient_id, age, gender, department, cost, diagnosis_code, timestamp, ingestion_timestamp,
           topic AS source_system, CAST(ingestion_timestamp AS DATE) AS ingestion_date
    FROM decoded
),
sliding_windows AS (
    SELECT date_trunc('minute', ingestion_timestamp) - to_minutes(k) AS window_start, cost
    FROM (SELECT ingestion_timestamp, cost, unnest(range(5)) AS k FROM decoded)
),
window_stats AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
           avg(cost) AS avg_cost, stddev_samp(cost) AS std_cost, count(*) AS record_count, count(cost) AS cost_count
    FROM sliding_windows GROUP BY window_start
)
