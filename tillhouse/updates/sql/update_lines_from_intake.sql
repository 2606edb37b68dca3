SELECT order_product_id, intake_id, lines.quantity AS old_quantity, lines.sales AS old_sales, lines.profit AS old_profit,
       winner.quantity, winner.sales, winner.profit, winner.profit_margin
FROM lines JOIN latest_intake AS winner USING (order_id, product_id)
