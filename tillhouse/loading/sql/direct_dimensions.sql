WITH pairs AS (
    SELECT *, unnest([1, 2, 3])::BIGINT AS segment_id, unnest(['Consumer', 'Corporate', 'Home Office']) AS segment_name
    FROM (SELECT region, row_number() OVER (ORDER BY region) AS city_id FROM staged GROUP BY region)
)
SELECT printf('CUST-%06d', row_number() OVER (ORDER BY segment_id, city_id)) AS customer_id,
       printf('Customer %d-%d', segment_id, city_id) AS customer_name, segment_id, city_id, segment_name,
       printf('Default City %d', city_id) AS city_name, region AS state_name
FROM pairs
