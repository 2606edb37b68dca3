SELECT *, count(*) AS violating_rows FROM (
    SELECT 'order' AS table_name, 'ship_date' AS column_name, order_id AS row_key FROM wh_order WHERE ship_date < order_date
    UNION ALL SELECT 'order_product', 'quantity', order_product_id::TEXT FROM wh_order_product WHERE quantity <= 0
    UNION ALL SELECT 'order_product', 'sales', order_product_id::TEXT FROM wh_order_product WHERE sales < 0
)
GROUP BY ALL
