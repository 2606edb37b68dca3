SELECT *, (sales::DECIMAL(20,4) * (copies - 1))::DECIMAL(20,4) AS surplus_sales
FROM (
    SELECT region_name, country_name, state_name, city_name, customer_name, segment_name,
           category_name, sub_category_name, product_name, order_date, ship_date, ship_mode_name,
           quantity, sales, profit, count(*) AS copies
    FROM view_rows GROUP BY ALL
)
WHERE copies > 1
