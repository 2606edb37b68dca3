WITH known AS (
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
)
SELECT request_id, status IS NULL AS is_valid, status FROM (
    SELECT request_id, CASE
        WHEN list_count([table_name, primary_key_column, primary_key_value, column_to_update]) < 4 THEN 'Error: Missing required parameters'
        WHEN names IS NULL THEN printf('Error: Table %s does not exist', table_name)
        WHEN NOT list_contains(names, primary_key_column) THEN printf('Error: Primary key column %s does not exist in table %s', primary_key_column, table_name)
        WHEN NOT list_contains(names, column_to_update) THEN printf('Error: Column %s does not exist in table %s', column_to_update, table_name)
    END AS status
    FROM update_request LEFT JOIN known USING (table_name)
)
