, stacked AS (
    SELECT 'age_by_gender' AS series, patient_id, gender AS grp, CAST(age AS DOUBLE) AS value FROM silver
    UNION ALL
    SELECT 'cost_by_department', patient_id, department, CASE WHEN NOT isnan(cost) THEN cost END FROM silver
), quartiles AS (
    SELECT series, grp, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM stacked GROUP BY series, grp
)
SELECT s.series, s.patient_id, s.grp, s.value, q.q1, q.q3
FROM stacked s JOIN quartiles q ON s.series = q.series AND s.grp IS NOT DISTINCT FROM q.grp
WHERE s.value < q.q1 - 1.5 * (q.q3 - q.q1) OR s.value > q.q3 + 1.5 * (q.q3 - q.q1)
