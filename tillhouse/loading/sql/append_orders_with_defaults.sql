SELECT printf('ORD-%06d', row_number() OVER (ORDER BY length(customer_id), customer_id, ship_mode_id) + (
           SELECT coalesce(max(try_cast(order_id[5:] AS BIGINT)), 0) FROM wh_order WHERE regexp_full_match(order_id, 'ORD-[0-9]{1,18}')
       )) AS order_id,
       DATE '2024-12-31' AS order_date, NULL::DATE AS ship_date, ship_mode_id, customer_id
FROM (SELECT ship_mode_id, customer_id FROM wh_order WHERE ship_date IS NULL)
SEMI JOIN ship_modes USING (ship_mode_id)
SEMI JOIN wh_customer USING (customer_id)
WHERE length(rtrim(customer_id, ' ')) <= 50
