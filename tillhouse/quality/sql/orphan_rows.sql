SELECT 'orphan_products' AS check_name, product_id AS row_key, sub_category_id::TEXT AS missing_key
FROM wh_product ANTI JOIN wh_sub_category USING (sub_category_id)
UNION ALL
SELECT 'orphan_lines', order_product_id::TEXT, order_id FROM wh_order_product ANTI JOIN wh_order USING (order_id)
