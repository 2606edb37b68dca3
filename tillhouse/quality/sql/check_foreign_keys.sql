SELECT table_name, column_name, text AS missing_value, count(*) AS orphan_rows
FROM cell_violations WHERE rule_name = 'foreign_key' GROUP BY ALL
