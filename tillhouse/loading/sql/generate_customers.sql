WITH pairs AS (
    SELECT concat('Customer from ', city_name, ' - ', segment.segment_name) AS customer_name, segment.segment_id AS segment_id, city_id
    FROM (SELECT *, unnest((SELECT list(segments) FROM segments)) AS segment FROM wh_city)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY segment_id, city_id) + (
        SELECT coalesce(max(try_cast(customer_id[6:] AS BIGINT)), 0) FROM wh_customer WHERE regexp_full_match(customer_id, 'CUST-[0-9]{1,18}')
    ) AS n
    FROM pairs WHERE length(rtrim(customer_name, ' ')) <= 100
)
SELECT printf('CUST-%06d', n) AS customer_id, customer_name, segment_id, city_id FROM numbered
