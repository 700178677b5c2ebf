, banded AS (
    SELECT CAST(CAST(floor(age / 5) * 5 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 5) * 5 + 4 AS BIGINT) AS VARCHAR) AS age_range,
           gender, department, diagnosis_code, cost, readmitted
    FROM silver
)
SELECT *, count(*) OVER (PARTITION BY age_range, gender, department) AS group_size
FROM banded QUALIFY group_size >= 5
