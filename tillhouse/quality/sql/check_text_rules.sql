SELECT table_name, rule_name, row_key, count(*) AS violating_rows
FROM cell_violations WHERE rule_name IN ('non_blank', 'allowed_value', 'id_format') GROUP BY ALL
