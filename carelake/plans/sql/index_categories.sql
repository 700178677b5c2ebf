, stacked AS (
    SELECT 'gender' AS column_name, gender AS value FROM silver
    UNION ALL SELECT 'department', department FROM silver
    UNION ALL SELECT 'diagnosis_code', diagnosis_code FROM silver
), freq AS (
    SELECT column_name, value, count(*) AS frequency FROM stacked GROUP BY column_name, value
), ranked AS (
    SELECT column_name, value, frequency,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS INTEGER) AS idx
    FROM freq WHERE value IS NOT NULL
), sizes AS (
    SELECT column_name, CAST(count(*) AS INTEGER) AS idx FROM ranked GROUP BY column_name
)
SELECT column_name, value, frequency, idx FROM ranked
UNION ALL
SELECT s.column_name, NULL, coalesce(f.frequency, 0), s.idx
FROM sizes s LEFT JOIN freq f ON f.column_name = s.column_name AND f.value IS NULL
