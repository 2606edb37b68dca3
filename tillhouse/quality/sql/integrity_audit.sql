SELECT 'orphan_products' AS check_name, count(*) AS issue_count FROM wh_product ANTI JOIN wh_sub_category USING (sub_category_id)
UNION ALL SELECT 'orphan_lines', count(*) FROM wh_order_product ANTI JOIN wh_order USING (order_id)
UNION ALL SELECT 'invalid_quantities', count(*) FILTER (quantity <= 0) FROM wh_order_product
UNION ALL SELECT 'duplicate_product_ids', count(*) - count(DISTINCT product_id) FROM wh_product
