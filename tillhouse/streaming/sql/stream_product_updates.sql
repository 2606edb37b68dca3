WITH changes AS (
    SELECT row_key AS product_id,
           last(new_value ORDER BY requested_at, request_id) FILTER (column_to_update = 'product_name') AS new_name,
           last(new_id ORDER BY requested_at, request_id) FILTER (column_to_update = 'sub_category_id') AS new_parent
    FROM keyed_requests
    WHERE table_name = 'product' AND CASE column_to_update
        WHEN 'product_name' THEN name_length BETWEEN 1 AND 255
        WHEN 'sub_category_id' THEN new_id IN (SELECT sub_category_id FROM wh_sub_category)
    END
    GROUP BY row_key
)
SELECT product_id, coalesce(new_name, product_name) AS product_name, coalesce(new_parent, sub_category_id) AS sub_category_id,
       changes.product_id IS NOT NULL AS is_updated
FROM wh_product LEFT JOIN changes USING (product_id)
