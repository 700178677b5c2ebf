, gold_rule_counts AS (
    SELECT 1 AS rule_no, 'patient_count' AS column_name, 'between' AS rule,
           count(*) FILTER (WHERE patient_count < 1 OR patient_count > 10000) AS violations FROM gold
    UNION ALL
    SELECT 2, 'total_billing', 'between',
           count(*) FILTER (WHERE isnan(total_billing) OR total_billing < 0 OR total_billing > 100000000) FROM gold
)
SELECT 'silver' AS layer, rule_no, column_name, rule, violations, violations = 0 AS success,
       bool_and(violations = 0) OVER () AS layer_success
FROM silver_rule_counts
UNION ALL
SELECT 'gold', rule_no, column_name, rule, violations, violations = 0,
       bool_and(violations = 0) OVER ()
FROM gold_rule_counts
