WITH totals AS (
    SELECT region_name, product_id, sum(sales) AS sales, sum(profit) AS profit
    FROM view_rows WHERE profit IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, 'best' AS list_name, row_number() OVER (PARTITION BY region_name ORDER BY profit DESC, product_id) AS list_rank FROM totals
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY region_name ORDER BY profit, product_id) FROM totals
)
SELECT region_name, list_name, list_rank::INT AS list_rank, product_id,
       round(sales, 2)::DECIMAL(18,2) AS total_sales, round(profit, 2)::DECIMAL(18,2) AS total_profit
FROM ranked WHERE list_rank <= 10
