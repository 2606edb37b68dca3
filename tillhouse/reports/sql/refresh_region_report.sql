WITH merged AS (
    SELECT order_id, product_id, coalesce(winner.sales, lines.sales) AS sales, coalesce(winner.profit, lines.profit) AS profit
    FROM lines FULL JOIN latest_intake AS winner USING (order_id, product_id)
), both_views AS (
    SELECT true AS is_old, region_name, sales, profit FROM view_rows
    UNION ALL
    SELECT false, region_name, sales, profit
    FROM merged
    JOIN wh_order USING (order_id) JOIN ship_modes USING (ship_mode_id)
    JOIN wh_customer USING (customer_id) JOIN segments USING (segment_id)
    JOIN wh_city USING (city_id) JOIN wh_state USING (state_id)
    JOIN regions USING (region_id) JOIN countries USING (country_id)
    JOIN wh_product USING (product_id) JOIN wh_sub_category USING (sub_category_id) JOIN categories USING (category_id)
    WHERE sales > 0
)
SELECT region_name,
       round(coalesce(sum(sales) FILTER (is_old), 0), 2)::DECIMAL(18,2) AS old_sales,
       round(coalesce(sum(profit) FILTER (is_old), 0), 2)::DECIMAL(18,2) AS old_profit,
       round(coalesce(sum(sales) FILTER (NOT is_old), 0), 2)::DECIMAL(18,2) AS total_sales,
       round(coalesce(sum(profit) FILTER (NOT is_old), 0), 2)::DECIMAL(18,2) AS total_profit
FROM both_views GROUP BY region_name
