SELECT (SELECT coalesce(max(order_product_id), 0) FROM lines) + row_number() OVER (ORDER BY length(order_id), order_id, product_id) AS order_product_id, *
FROM (
    SELECT order_id, product_id, quantity, sales, profit, profit_margin, intake_id
    FROM intake_margins ANTI JOIN lines USING (order_id, product_id)
    QUALIFY intake_id = min(intake_id) OVER (PARTITION BY order_id, product_id)
)
