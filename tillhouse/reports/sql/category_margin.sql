SELECT category_name, sub_category_name,
       round(sum(sales), 2)::DECIMAL(18,2) AS total_sales, round(sum(profit), 2)::DECIMAL(18,2) AS total_profit,
       round((sum(profit) * 10000)::HUGEINT * 100000 // (sum(sales) * 10000)::HUGEINT * 0.001, 2)::DECIMAL(18,2) AS profit_margin
FROM view_rows GROUP BY ALL
