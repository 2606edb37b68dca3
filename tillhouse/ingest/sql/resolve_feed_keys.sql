SELECT region, category, sub_category, region_id, category_id, sub_category_id,
       count(*) AS feed_rows, count(*) FILTER (is_known) AS known_product_rows
FROM staged
LEFT JOIN (SELECT DISTINCT product_id, true AS is_known FROM wh_product) USING (product_id)
LEFT JOIN (SELECT region_name AS region, min(region_id) AS region_id FROM regions GROUP BY ALL) USING (region)
LEFT JOIN (SELECT category_name AS category, min(category_id) AS category_id FROM categories GROUP BY ALL) USING (category)
LEFT JOIN (SELECT sub_category_name AS sub_category, category_id, min(sub_category_id) AS sub_category_id FROM wh_sub_category GROUP BY ALL)
    USING (sub_category, category_id)
GROUP BY ALL
