WITH declared AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position
    FROM (VALUES
        ('region', ['region_id', 'region_name']),
        ('country', ['country_id', 'country_name']),
        ('category', ['category_id', 'category_name']),
        ('segment', ['segment_id', 'segment_name']),
        ('ship_mode', ['ship_mode_id', 'ship_mode_name']),
        ('sub_category', ['sub_category_id', 'sub_category_name', 'category_id']),
        ('state', ['state_id', 'state_name', 'country_id', 'region_id']),
        ('city', ['city_id', 'city_name', 'state_id']),
        ('customer', ['customer_id', 'customer_name', 'segment_id', 'city_id']),
        ('product', ['product_id', 'product_name', 'sub_category_id']),
        ('order', ['order_id', 'order_date', 'ship_date', 'ship_mode_id', 'customer_id']),
        ('order_product', ['order_product_id', 'order_id', 'product_id', 'quantity', 'sales', 'profit', 'profit_margin'])
    ) AS tables (table_name, names)
), stored AS (
    SELECT table_name, column_name, text, 1 AS is_row FROM cells
    UNION ALL SELECT 'order_product', 'profit_margin', profit_margin::TEXT, 1 FROM lines
)
SELECT table_name, column_name, column_position, count(is_row) AS row_count,
       count(is_row) - count(text) AS null_count, count(DISTINCT text) AS distinct_count
FROM declared LEFT JOIN stored USING (table_name, column_name)
GROUP BY ALL
