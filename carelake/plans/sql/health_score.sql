, checked AS (
    SELECT patient_id IS NOT NULL AND admission_date IS NOT NULL
           AND (age IS NULL OR age BETWEEN 0 AND 120)
           AND (cost IS NULL OR (NOT isnan(cost) AND cost BETWEEN 0 AND 1000000))
           AND (gender IS NULL OR gender IN ('M', 'F', 'O'))
           AND (diagnosis_code IS NULL OR diagnosis_code IN ('I10', 'E11.9', 'F32.9', 'M54.5', 'J06.9', 'Z00.00'))
           AS passes
    FROM silver
)
SELECT count(*) AS rows, count(*) FILTER (WHERE passes) AS passing,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE passes)) / count(*) END AS health_score
FROM checked
