, numeric_cols AS (
    SELECT 'record_id' AS column_name, CAST(record_id AS DOUBLE) AS v FROM silver
    UNION ALL SELECT 'age', CAST(age AS DOUBLE) FROM silver
    UNION ALL SELECT 'cost', cost FROM silver
    UNION ALL SELECT 'readmitted', CAST(readmitted AS DOUBLE) FROM silver
), text_cols AS (
    SELECT 'source_file' AS column_name, source_file AS t FROM silver
    UNION ALL SELECT 'patient_id', patient_id FROM silver
    UNION ALL SELECT 'name', name FROM silver
    UNION ALL SELECT 'gender', gender FROM silver
    UNION ALL SELECT 'department', department FROM silver
    UNION ALL SELECT 'diagnosis_code', diagnosis_code FROM silver
    UNION ALL SELECT 'blood_pressure', blood_pressure FROM silver
    UNION ALL SELECT 'source_system', source_system FROM silver
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM (SELECT column_name, CASE WHEN NOT isnan(v) THEN v END AS v FROM numeric_cols)
GROUP BY column_name
UNION ALL
SELECT column_name, count(t), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       min(t), max(t)
FROM text_cols GROUP BY column_name
