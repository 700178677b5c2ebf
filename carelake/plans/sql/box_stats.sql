, stacked AS (
    SELECT 'age_by_gender' AS series, gender AS grp, CAST(age AS DOUBLE) AS value FROM silver
    UNION ALL
    SELECT 'cost_by_department', department, CASE WHEN NOT isnan(cost) THEN cost END FROM silver
), quartiles AS (
    SELECT series, grp, count(value) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM stacked GROUP BY series, grp
)
SELECT q.series, q.grp, q.n, q.q1, q.median, q.q3,
       (SELECT min(s.value) FROM stacked s WHERE s.series = q.series AND s.grp IS NOT DISTINCT FROM q.grp
          AND s.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       (SELECT max(s.value) FROM stacked s WHERE s.series = q.series AND s.grp IS NOT DISTINCT FROM q.grp
          AND s.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM quartiles q
