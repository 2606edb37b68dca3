SELECT segment_name, ship_mode_name, count(*) AS line_count, round(sum(sales), 2)::DECIMAL(18,2) AS total_sales,
       count(*) FILTER (profit < 0) AS loss_count, avg(ship_date - order_date) AS mean_days_to_ship
FROM view_rows GROUP BY ALL
