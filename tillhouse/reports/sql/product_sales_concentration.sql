WITH ranked AS (
    SELECT product_id, row_number() OVER by_sales AS sales_rank, sum(sales) AS total_sales,
           sum(sum(sales)) OVER by_sales AS running_sales, sum(sum(sales)) OVER () AS all_sales
    FROM view_rows GROUP BY product_id
    WINDOW by_sales AS (ORDER BY sum(sales) DESC, product_id)
)
SELECT product_id, sales_rank, total_sales::DECIMAL(20,4) AS total_sales, running_sales::DECIMAL(20,4) AS running_sales,
       round((running_sales * 10000)::HUGEINT * 100000 // (all_sales * 10000)::HUGEINT * 0.001, 2)::DECIMAL(5,2) AS running_percent
FROM ranked
