WITH targets AS (SELECT city_id, customer_id, count(*) AS n FROM wh_customer WHERE city_id IS NOT NULL GROUP BY ALL)
SELECT city_id, sum(n)::BIGINT AS target_rows, coalesce(sum(n) FILTER (orders > 0), 0)::BIGINT AS blocked_rows,
       coalesce(sum(orders), 0)::BIGINT AS blocking_orders, CASE WHEN count(orders) = 0 THEN sum(n) ELSE 0 END::BIGINT AS deleted_rows
FROM targets LEFT JOIN (SELECT customer_id, count(*) AS orders FROM wh_order GROUP BY ALL) USING (customer_id)
GROUP BY city_id
