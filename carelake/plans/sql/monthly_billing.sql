, admissions_now AS (
    SELECT * FROM bronze
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingestion_timestamp DESC, source_file DESC) = 1
), months AS (
    SELECT CAST(date_trunc('month', admission_date) AS DATE) AS month, trim(upper(department), ' ') AS department,
           count(*) AS admissions, count(*) FILTER (WHERE cost IS NULL OR isnan(cost)) AS unpriced,
           sum(cost) FILTER (WHERE NOT isnan(cost)) AS total_billing
    FROM admissions_now GROUP BY ALL
)
SELECT m.month, m.department, m.admissions, m.unpriced, m.total_billing, p.total_billing AS previous_billing,
       CASE WHEN p.total_billing <> 0 THEN m.total_billing / p.total_billing END AS billing_ratio
FROM months m LEFT JOIN months p
  ON p.department IS NOT DISTINCT FROM m.department AND p.month = m.month - INTERVAL 1 MONTH
