SELECT order_number, printf('ORD-%06d', order_number) AS new_order_id, * EXCLUDE (order_number)
FROM (
    SELECT *, row_number() OVER (
        ORDER BY order_date NULLS LAST, length(customer_id) NULLS LAST, customer_id, length(order_id), order_id,
                 ship_date NULLS LAST, ship_mode_id NULLS LAST
    ) AS order_number
    FROM wh_order
)
