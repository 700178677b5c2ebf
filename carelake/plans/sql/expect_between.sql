SELECT column_name, rule, violations, violations = 0 AS success FROM silver_rule_counts WHERE rule = 'between'
