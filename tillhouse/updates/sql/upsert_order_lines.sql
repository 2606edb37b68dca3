SELECT *, 'kept' AS merge_action FROM lines ANTI JOIN latest_intake USING (order_id, product_id)
UNION ALL
SELECT order_product_id, order_id, product_id, quantity, sales, profit, profit_margin, 'updated'
FROM (SELECT order_product_id, order_id, product_id FROM lines) JOIN latest_intake USING (order_id, product_id)
UNION ALL
SELECT (SELECT coalesce(max(order_product_id), 0) FROM lines) + row_number() OVER (ORDER BY length(order_id), order_id, product_id),
       order_id, product_id, quantity, sales, profit, profit_margin, 'inserted'
FROM latest_intake ANTI JOIN lines USING (order_id, product_id)
