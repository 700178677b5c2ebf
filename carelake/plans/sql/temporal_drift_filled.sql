, days AS (
    SELECT CAST(unnest(generate_series(CAST((SELECT min(admission_date) FROM day_counts) AS TIMESTAMP),
                                       CAST((SELECT max(admission_date) FROM day_counts) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS admission_date
), filled AS (
    SELECT d.admission_date, coalesce(c.count, 0) AS count
    FROM days d LEFT JOIN day_counts c ON c.admission_date = d.admission_date
), framed AS (
    SELECT admission_date, count,
           CAST(count(count) OVER w AS HUGEINT) AS n, CAST(sum(count) OVER w AS HUGEINT) AS s,
           CAST(sum(CAST(count AS HUGEINT) * count) OVER w AS HUGEINT) AS ss
    FROM filled
    WINDOW w AS (ORDER BY admission_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT admission_date, count,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) END AS moving_avg,
       CASE WHEN n >= 2 THEN sqrt(CAST(n * ss - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS moving_std,
       coalesce(n >= 2 AND n * ss - s * s > 0
                AND (n * count - s) * (n * count - s) * (n - 1) > 4 * n * (n * ss - s * s), false) AS is_drift
FROM framed
