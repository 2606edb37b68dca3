WITH hierarchy AS (
    SELECT *, 1 AS gain FROM later_hierarchy
    UNION ALL BY NAME SELECT *, -1 AS gain FROM wh_lookup WHERE table_name NOT IN ('sub_category', 'state', 'city')
    UNION ALL BY NAME SELECT *, 'sub_category' AS table_name, -1 AS gain FROM wh_sub_category
    UNION ALL BY NAME SELECT *, 'state' AS table_name, -1 AS gain FROM wh_state
    UNION ALL BY NAME SELECT *, 'city' AS table_name, -1 AS gain FROM wh_city
), master AS (
    SELECT *, 1 AS gain FROM later_master
    UNION ALL BY NAME SELECT *, 'customer' AS table_name, -1 AS gain FROM wh_customer
    UNION ALL BY NAME SELECT *, 'product' AS table_name, -1 AS gain FROM wh_product
), signed_rows AS (
    SELECT table_name, gain, CASE
        WHEN table_name IN ('region', 'country', 'category', 'segment', 'ship_mode') THEN [member_id::TEXT, member_name]
        WHEN table_name = 'sub_category' THEN [sub_category_id::TEXT, sub_category_name, category_id::TEXT]
        WHEN table_name = 'state' THEN [state_id::TEXT, state_name, country_id::TEXT, region_id::TEXT]
        WHEN table_name = 'city' THEN [city_id::TEXT, city_name, state_id::TEXT]
    END AS row_values FROM hierarchy
    UNION ALL SELECT table_name, gain, CASE table_name
        WHEN 'customer' THEN [customer_id, customer_name, segment_id::TEXT, city_id::TEXT]
        WHEN 'product' THEN [product_id, product_name, sub_category_id::TEXT]
    END FROM master
    UNION ALL SELECT 'order', gain, [order_id, order_date::TEXT, ship_date::TEXT, ship_mode_id::TEXT, customer_id]
    FROM (SELECT *, 1 AS gain FROM later_order UNION ALL SELECT *, -1 FROM wh_order)
    UNION ALL SELECT 'order_product', gain, [order_product_id::TEXT, order_id, product_id, quantity::TEXT, sales::TEXT, profit::TEXT]
    FROM (SELECT *, 1 AS gain FROM later_order_product UNION ALL SELECT *, -1 FROM wh_order_product)
)
SELECT table_name, row_values[1] AS row_key, row_values,
       CASE WHEN sum(gain) > 0 THEN 'gained' ELSE 'lost' END AS change, abs(sum(gain))::BIGINT AS copies
FROM signed_rows WHERE row_values IS NOT NULL
GROUP BY table_name, row_values HAVING sum(gain) <> 0
