WITH shown AS (SELECT order_product_id, count(*) AS copies, sum(sales) AS shown_sales FROM view_rows GROUP BY ALL)
SELECT CASE
           WHEN (sales > 0) IS NOT TRUE THEN 'no_sales'
           WHEN (product_id IN (SELECT product_id FROM wh_product JOIN wh_sub_category USING (sub_category_id) JOIN categories USING (category_id))) IS NOT TRUE THEN 'product_path'
           WHEN (order_id IN (SELECT order_id FROM wh_order)) IS NOT TRUE THEN 'order_missing'
           WHEN copies IS NULL THEN 'order_path'
           WHEN copies > 1 THEN 'multiplied'
           ELSE 'once'
       END AS fate,
       count(*) AS line_count, coalesce(sum(sales), 0)::DECIMAL(20,4) AS line_sales,
       coalesce(sum(copies), 0)::BIGINT AS view_rows, coalesce(sum(shown_sales), 0)::DECIMAL(20,4) AS view_sales
FROM wh_order_product LEFT JOIN shown USING (order_product_id)
GROUP BY fate
