WITH actuals AS (
    SELECT (SELECT order_id FROM wh_order ORDER BY length(order_id), order_id LIMIT 1) AS order_id, product_id, quantity, sales, profit
    FROM staged SEMI JOIN wh_product USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY quantity NULLS LAST, sales NULLS LAST, profit NULLS LAST) = 1
)
SELECT *, false AS is_overlaid FROM lines ANTI JOIN actuals USING (order_id, product_id)
UNION ALL
SELECT order_product_id, order_id, product_id, quantity, sales, profit,
       try_cast(CASE WHEN sales > 0 THEN round((profit * 10000)::HUGEINT * 100000 // (sales * 10000)::HUGEINT * 0.001, 2) ELSE 0 END AS DECIMAL(5,2)), true
FROM (SELECT order_product_id, order_id, product_id FROM lines) JOIN actuals USING (order_id, product_id)
