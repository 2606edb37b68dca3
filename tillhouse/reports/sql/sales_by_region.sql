SELECT region_name, round(sum(sales), 2)::DECIMAL(18,2) AS total_sales, round(sum(profit), 2)::DECIMAL(18,2) AS total_profit
FROM view_rows GROUP BY ALL
