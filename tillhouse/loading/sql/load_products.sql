SELECT *, false AS is_new FROM wh_product
UNION ALL
SELECT product_id, product_name, sub_category_id, true
FROM categorised JOIN loaded_sub_categories USING (sub_category_name, category_id)
WHERE well_formed AND product_id NOT IN (SELECT product_id FROM wh_product)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, sub_category_id) = 1
