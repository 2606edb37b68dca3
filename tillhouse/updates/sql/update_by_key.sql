WITH flagged AS (
    SELECT *, count(*) FILTER (is_match) OVER () AS n,
           count(*) FILTER (is_match AND order_date > DATE '2024-12-31') OVER () > 0 AS is_refused
    FROM (SELECT *, customer_id = 'CUST-000001' AS is_match FROM wh_order)
)
SELECT order_id, order_date, CASE WHEN is_match AND NOT is_refused THEN DATE '2024-12-31' ELSE ship_date END AS ship_date,
       ship_mode_id, customer_id,
       CASE
           WHEN is_refused THEN 'Error: Update of order.ship_date refused: date_order'
           WHEN n = 0 THEN 'Warning: No rows were updated. The specified primary key value might not exist.'
           WHEN n = 1 THEN 'Success: Updated column ship_date for row with customer_id = CUST-000001'
           ELSE printf('Warning: Multiple rows (%d) were updated. This suggests the column specified is not a proper primary key.', n)
       END AS status
FROM flagged
