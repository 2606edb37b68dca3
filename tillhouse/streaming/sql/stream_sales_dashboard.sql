SELECT region_name, category_name, date_trunc('month', order_date)::DATE AS order_month,
       count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_count,
       round(sum(sales), 2)::DECIMAL(18,2) AS total_sales, round(sum(profit), 2)::DECIMAL(18,2) AS total_profit
FROM view_rows GROUP BY ALL
