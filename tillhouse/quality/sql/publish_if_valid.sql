SELECT table_name, rule_name, count(*) AS violating_rows FROM (
    SELECT DISTINCT table_name, rule_name, row_no FROM cell_violations
    UNION ALL
    SELECT table_name, rule_name, row_no FROM key_values WHERE first_value IS NOT NULL AND second_value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY table_name, rule_name, first_value, second_value) > 1
    UNION ALL SELECT 'order', 'date_order', NULL FROM wh_order WHERE ship_date < order_date
    UNION ALL SELECT 'order_product', 'range', NULL FROM wh_order_product WHERE quantity <= 0 OR sales < 0
    UNION ALL SELECT 'order_product', 'margin_overflow', NULL FROM line_ratios WHERE sales > 0 AND abs(margin_percent) > 999.99
)
GROUP BY ALL
