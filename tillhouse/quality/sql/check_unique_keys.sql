SELECT table_name, rule_name, first_value, second_value, count(*) AS row_count
FROM key_values WHERE first_value IS NOT NULL AND second_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
