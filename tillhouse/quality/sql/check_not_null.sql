SELECT table_name, column_name, row_key, count(*) AS violating_rows
FROM cell_violations WHERE rule_name = 'not_null' GROUP BY ALL
