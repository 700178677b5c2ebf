, per_dept AS (SELECT department, sum(total_billing) AS revenue FROM gold GROUP BY department),
total AS (SELECT sum(revenue) AS t FROM per_dept)
SELECT department, revenue,
       CASE WHEN (SELECT t FROM total) = 0 THEN NULL ELSE revenue / (SELECT t FROM total) END AS share
FROM per_dept
