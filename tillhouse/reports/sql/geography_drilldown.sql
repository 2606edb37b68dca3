WITH shares AS (
    SELECT *, sum(sales) OVER () AS all_sales, sum(sales) OVER (PARTITION BY country_name) AS country_sales,
           sum(sales) OVER (PARTITION BY country_name, state_name) AS state_sales
    FROM view_rows
), levels AS (
    SELECT 3 AS depth, country_name, state_name, city_name, customer_id, order_id, sales, state_sales AS parent_sales FROM shares
    UNION ALL SELECT 2, country_name, state_name, NULL, customer_id, order_id, sales, country_sales FROM shares
    UNION ALL SELECT 1, country_name, NULL, NULL, customer_id, order_id, sales, all_sales FROM shares
)
SELECT depth, country_name, state_name, city_name,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
       round(sum(sales), 2)::DECIMAL(18,2) AS total_sales,
       round((sum(sales) * 10000)::HUGEINT * 100000 // (max(parent_sales) * 10000)::HUGEINT * 0.001, 2)::DECIMAL(5,2) AS share_percent
FROM levels GROUP BY ALL
