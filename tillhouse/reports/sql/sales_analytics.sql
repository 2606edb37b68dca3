SELECT region_name, country_name, state_name, city_name, customer_name, segment_name,
       category_name, sub_category_name, product_name, order_date, ship_date, ship_mode_name,
       quantity, sales, profit, margin_percent AS profit_margin_percent,
       CASE sign(profit) WHEN -1 THEN 'Loss' WHEN 0 THEN 'Break-even' ELSE 'Profit' END AS profit_status,
       date_diff('day', order_date, ship_date)::INT AS days_to_ship
FROM view_rows
