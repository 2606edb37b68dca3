SELECT table_name, column_name, row_key, count(*) AS violating_rows, max(length(rtrim(text, ' ')))::DECIMAL(18,2) AS worst_size
FROM cell_violations WHERE rule_name = 'length' GROUP BY ALL
UNION ALL
SELECT 'order_product', 'profit_margin', order_product_id::TEXT, 1, abs(margin_percent)
FROM line_ratios WHERE sales > 0 AND abs(margin_percent) > 999.99
