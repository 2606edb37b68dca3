WITH names AS (
    SELECT product_id, min(product_name) AS product_name, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS request_id
    FROM wh_product GROUP BY product_id
    UNION ALL
    SELECT row_key, new_value, requested_at, request_id FROM keyed_requests
    WHERE table_name = 'product' AND column_to_update = 'product_name' AND name_length BETWEEN 1 AND 255
      AND row_key IN (SELECT product_id FROM wh_product)
), versions AS (
    SELECT * FROM names
    QUALIFY valid_from IS NULL
         OR product_name IS DISTINCT FROM lag(product_name) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST, request_id)
)
SELECT product_id, (row_number() OVER in_time)::INT AS version_no, product_name, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST, request_id)
