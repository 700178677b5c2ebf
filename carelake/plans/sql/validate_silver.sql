SELECT rule_no, column_name, rule, violations, violations = 0 AS success,
       bool_and(violations = 0) OVER () AS layer_success
FROM silver_rule_counts
