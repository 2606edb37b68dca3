SELECT order_product_id, order_id, product_id, sales FROM wh_order_product ANTI JOIN wh_order USING (order_id)
