SELECT product_id, product_name, category, sub_category, count(*) AS feed_rows,
       count(*) OVER (PARTITION BY product_id) AS variant_count,
       min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery, count(is_stored) > 0 AS name_is_stored
FROM staged
LEFT JOIN (SELECT DISTINCT product_id, product_name, true AS is_stored FROM wh_product) USING (product_id, product_name)
GROUP BY product_id, product_name, category, sub_category
QUALIFY variant_count > 1
