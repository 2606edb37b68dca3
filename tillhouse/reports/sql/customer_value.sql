SELECT customer_id, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2024-12-31' - max(order_date))::INT AS days_since_last_order,
       round(coalesce(sum(sales), 0), 2)::DECIMAL(18,2) AS total_sales,
       round(coalesce(sum(profit), 0), 2)::DECIMAL(18,2) AS total_profit
FROM (SELECT DISTINCT customer_id FROM wh_customer) LEFT JOIN view_rows USING (customer_id)
GROUP BY customer_id
