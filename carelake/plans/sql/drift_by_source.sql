, source_days AS (
    SELECT source_system, admission_date, count(*) AS count
    FROM bronze WHERE admission_date IS NOT NULL GROUP BY source_system, admission_date
), framed AS (
    SELECT source_system, admission_date, count,
           CAST(count(count) OVER w AS HUGEINT) AS n, CAST(sum(count) OVER w AS HUGEINT) AS s,
           CAST(sum(CAST(count AS HUGEINT) * count) OVER w AS HUGEINT) AS ss
    FROM source_days
    WINDOW w AS (PARTITION BY source_system ORDER BY admission_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT source_system, admission_date, count,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) END AS moving_avg,
       CASE WHEN n >= 2 THEN sqrt(CAST(n * ss - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS moving_std,
       coalesce(n >= 2 AND n * ss - s * s > 0
                AND (n * count - s) * (n * count - s) * (n - 1) > 4 * n * (n * ss - s * s), false) AS is_drift
FROM framed
