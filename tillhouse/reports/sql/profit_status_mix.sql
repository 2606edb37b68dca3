WITH mix AS (
    SELECT region_name, category_name, sub_category_name,
           CASE sign(profit) WHEN -1 THEN 'Loss' WHEN 0 THEN 'Break-even' ELSE 'Profit' END AS profit_status,
           count(*) AS line_count, sum(sales) AS sales, sum(profit) AS profit
    FROM view_rows GROUP BY ALL
)
SELECT region_name, category_name, sub_category_name, profit_status, line_count,
       round(line_count * 100000 // sum(line_count) OVER (PARTITION BY region_name, category_name, sub_category_name) * 0.001, 2)::DECIMAL(5,2) AS line_percent,
       round(sales, 2)::DECIMAL(18,2) AS total_sales, round(profit, 2)::DECIMAL(18,2) AS total_profit
FROM mix
