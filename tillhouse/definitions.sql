-- Definitions shared by the cross-check statements.
WITH
regions AS (SELECT member_id AS region_id, member_name AS region_name FROM wh_lookup WHERE table_name = 'region'),
countries AS (SELECT member_id AS country_id, member_name AS country_name FROM wh_lookup WHERE table_name = 'country'),
categories AS (SELECT member_id AS category_id, member_name AS category_name FROM wh_lookup WHERE table_name = 'category'),
segments AS (SELECT member_id AS segment_id, member_name AS segment_name FROM wh_lookup WHERE table_name = 'segment'),
ship_modes AS (SELECT member_id AS ship_mode_id, member_name AS ship_mode_name FROM wh_lookup WHERE table_name = 'ship_mode'),

-- DuckDB divides decimals as doubles, so every exact ratio is taken on whole ten-thousandths,
-- cut off at three places and then rounded to two.
line_ratios AS (
    SELECT *, round((profit * 10000)::HUGEINT * 100000 // nullif((sales * 10000)::HUGEINT, 0) * 0.001, 2)::DECIMAL(18,2) AS margin_percent
    FROM wh_order_product
),
lines AS (
    SELECT * EXCLUDE (margin_percent), try_cast(CASE WHEN sales > 0 THEN margin_percent ELSE 0 END AS DECIMAL(5,2)) AS profit_margin
    FROM line_ratios
),
view_rows AS (
    SELECT *
    FROM line_ratios
    JOIN wh_order USING (order_id) JOIN ship_modes USING (ship_mode_id)
    JOIN wh_customer USING (customer_id) JOIN segments USING (segment_id)
    JOIN wh_city USING (city_id) JOIN wh_state USING (state_id)
    JOIN regions USING (region_id) JOIN countries USING (country_id)
    JOIN wh_product USING (product_id) JOIN wh_sub_category USING (sub_category_id) JOIN categories USING (category_id)
    WHERE sales > 0
),

checked_feed AS (
    SELECT *, CASE
        WHEN list_min(list_transform([region, product_id, category, sub_category, product_name], lambda t: length(trim(coalesce(t, ''), ' ')))) = 0 THEN 'missing_text'
        WHEN quantity <= 0 OR sales < 0 THEN 'bad_number'
    END AS reject_reason
    FROM sales_feed
),
staged AS (
    SELECT * EXCLUDE (reject_reason), regexp_full_match(product_id, '[A-Z]{3}-[A-Z]{2}-[0-9]{8}') AS well_formed
    FROM checked_feed
    WHERE reject_reason IS NULL
      AND list_max(list_transform([region, product_id, category, sub_category], lambda t: length(rtrim(t, ' ')))) <= 50
      AND length(rtrim(product_name, ' ')) <= 255
),

-- The dimensions once the feed's members have been added.
loaded_lookups AS (
    SELECT *, false AS is_new FROM wh_lookup WHERE table_name IN ('region', 'category')
    UNION ALL
    SELECT table_name, coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY member_name), member_name, true
    FROM (SELECT 'region' AS table_name, region AS member_name FROM staged UNION SELECT 'category', category FROM staged)
    ANTI JOIN wh_lookup USING (table_name, member_name)
    LEFT JOIN (SELECT table_name, max(member_id) AS last_id FROM wh_lookup GROUP BY ALL) USING (table_name)
),
categorised AS (
    SELECT *, sub_category AS sub_category_name FROM staged
    JOIN (SELECT member_name AS category, min(member_id) AS category_id FROM loaded_lookups WHERE table_name = 'category' GROUP BY ALL) USING (category)
),
loaded_sub_categories AS (
    SELECT *, false AS is_new FROM wh_sub_category
    UNION ALL
    SELECT (SELECT coalesce(max(sub_category_id), 0) FROM wh_sub_category) + row_number() OVER (ORDER BY sub_category_name, category_id), *, true
    FROM (SELECT sub_category_name, category_id FROM categorised EXCEPT SELECT sub_category_name, category_id FROM wh_sub_category)
),

-- Every stored value as text, and every key, with a number that tells a table's rows apart.
numbered_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM (
        SELECT table_name, [table_name || '_id', table_name || '_name'] AS names, [member_id::TEXT, member_name] AS texts
        FROM wh_lookup WHERE table_name IN ('region', 'country', 'category', 'segment', 'ship_mode')
        UNION ALL SELECT 'sub_category', ['sub_category_id', 'sub_category_name', 'category_id'], [sub_category_id::TEXT, sub_category_name, category_id::TEXT] FROM wh_sub_category
        UNION ALL SELECT 'state', ['state_id', 'state_name', 'country_id', 'region_id'], [state_id::TEXT, state_name, country_id::TEXT, region_id::TEXT] FROM wh_state
        UNION ALL SELECT 'city', ['city_id', 'city_name', 'state_id'], [city_id::TEXT, city_name, state_id::TEXT] FROM wh_city
        UNION ALL SELECT 'customer', ['customer_id', 'customer_name', 'segment_id', 'city_id'], [customer_id, customer_name, segment_id::TEXT, city_id::TEXT] FROM wh_customer
        UNION ALL SELECT 'product', ['product_id', 'product_name', 'sub_category_id'], [product_id, product_name, sub_category_id::TEXT] FROM wh_product
        UNION ALL SELECT 'order', ['order_id', 'order_date', 'ship_date', 'ship_mode_id', 'customer_id'],
            [order_id, order_date::TEXT, ship_date::TEXT, ship_mode_id::TEXT, customer_id] FROM wh_order
        UNION ALL SELECT 'order_product', ['order_product_id', 'order_id', 'product_id', 'quantity', 'sales', 'profit'],
            [order_product_id::TEXT, order_id, product_id, quantity::TEXT, sales::TEXT, profit::TEXT] FROM wh_order_product
    )
),
cells AS (
    SELECT row_no, table_name, texts[1] AS row_key, unnest(names) AS column_name, unnest(texts) AS text FROM numbered_rows
),
key_values AS (
    SELECT row_no, table_name, 'primary_key' AS rule_name, texts[1] AS first_value, '' AS second_value FROM numbered_rows
    UNION ALL
    SELECT row_no, table_name, 'unique', texts[2], CASE WHEN len(texts) > 2 THEN texts[3] ELSE '' END
    FROM numbered_rows WHERE table_name NOT IN ('customer', 'product', 'order')
),
cell_violations AS (
    SELECT *, 'not_null' AS rule_name FROM cells WHERE text IS NULL AND column_name <> 'ship_date'
    UNION ALL SELECT *, 'non_blank' FROM cells
    WHERE suffix(column_name, '_name') AND column_name NOT IN ('state_name', 'ship_mode_name') AND trim(text, ' ') = ''
    UNION ALL SELECT *, 'allowed_value' FROM cells
    WHERE column_name = 'ship_mode_name' AND text NOT IN ('Standard Class', 'Second Class', 'First Class', 'Same Day')
    UNION ALL SELECT *, 'id_format' FROM cells
    WHERE table_name = 'product' AND column_name = 'product_id' AND NOT regexp_full_match(text, '[A-Z]{3}-[A-Z]{2}-[0-9]{8}')
    UNION ALL SELECT *, 'length' FROM cells
    WHERE length(rtrim(text, ' ')) > CASE WHEN column_name = 'product_name' THEN 255 WHEN column_name IN ('country_name', 'city_name', 'customer_name') THEN 100 ELSE 50 END
    UNION ALL SELECT *, 'foreign_key' FROM cells
    ANTI JOIN (SELECT column_name, text FROM cells WHERE column_name = table_name || '_id') USING (column_name, text)
    WHERE suffix(column_name, '_id') AND text IS NOT NULL
),

-- Requests that address a row by its primary key, with the new value read as an id and as a name.
keyed_requests AS (
    SELECT *, primary_key_value AS row_key,
           CASE WHEN regexp_full_match(new_value, ' *[+-]?[0-9]+ *') THEN try_cast(new_value AS BIGINT) END AS new_id,
           length(rtrim(new_value, ' ')) AS name_length
    FROM update_request WHERE primary_key_column = table_name || '_id'
),

sound_intake AS (
    SELECT DISTINCT * FROM line_intake
    WHERE quantity > 0 AND sales >= 0 AND profit IS NOT NULL
      AND (sales = 0 OR abs(profit) * 100 < sales * 999.995)
      AND order_id IN (SELECT order_id FROM wh_order) AND product_id IN (SELECT product_id FROM wh_product)
),
intake_margins AS (
    SELECT *, coalesce(round((profit * 10000)::HUGEINT * 100000 // nullif((sales * 10000)::HUGEINT, 0) * 0.001, 2), 0)::DECIMAL(5,2) AS profit_margin
    FROM sound_intake
),
latest_intake AS (
    SELECT * FROM intake_margins
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY changed_at DESC, intake_id DESC) = 1
)
