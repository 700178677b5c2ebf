, admissions_now AS (
    SELECT * FROM bronze
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_timestamp DESC, source_file DESC) = 1
), stays AS (
    SELECT record_id, trim(upper(patient_id), ' ') AS patient_id, trim(upper(department), ' ') AS department,
           admission_date, readmitted AS recorded
    FROM admissions_now WHERE trim(upper(patient_id), ' ') <> '' AND admission_date IS NOT NULL
), followed AS (
    SELECT *, min(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date
                                        RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING) AS next_admission_date
    FROM stays
)
SELECT record_id, patient_id, department, admission_date, next_admission_date,
       CASE WHEN next_admission_date - admission_date <= 30 THEN 1
            WHEN admission_date + 30 <= (SELECT max(admission_date) FROM stays) THEN 0 END AS readmitted_30d,
       recorded
FROM followed
