WITH monthly AS (
    SELECT category_name, segment_name, date_trunc('month', order_date)::DATE AS order_month, sum(sales) AS sales
    FROM view_rows WHERE order_date IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT category_name, segment_name, (order_month + INTERVAL 1 YEAR)::DATE AS order_month, sales AS prior FROM monthly
)
SELECT category_name, segment_name, order_month, round(sales, 2)::DECIMAL(18,2) AS total_sales,
       round(sum(sales) OVER (PARTITION BY category_name, segment_name, year(order_month) ORDER BY order_month), 2)::DECIMAL(18,2) AS year_to_date_sales,
       round(prior, 2)::DECIMAL(18,2) AS prior_year_sales,
       round(((sales - prior) * 10000)::HUGEINT * 100000 // (prior * 10000)::HUGEINT * 0.001, 2)::DECIMAL(18,2) AS growth_percent
FROM monthly LEFT JOIN earlier USING (category_name, segment_name, order_month)
