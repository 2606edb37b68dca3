WITH checked AS (
    SELECT *, (CASE column_to_update
        WHEN 'customer_name' THEN name_length BETWEEN 1 AND 100
        WHEN 'segment_id' THEN new_id IN (SELECT segment_id FROM segments)
        ELSE new_id IN (SELECT city_id FROM wh_city)
    END) IS TRUE AS accepted
    FROM keyed_requests WHERE table_name = 'customer' AND column_to_update IN ('customer_name', 'segment_id', 'city_id')
), changes AS (
    SELECT row_key AS customer_id, count(*) FILTER (accepted) AS applied, count(*) FILTER (NOT accepted) AS refused,
           last(new_value ORDER BY requested_at, request_id) FILTER (accepted AND column_to_update = 'customer_name') AS new_name,
           last(new_id ORDER BY requested_at, request_id) FILTER (accepted AND column_to_update = 'segment_id') AS new_segment,
           last(new_id ORDER BY requested_at, request_id) FILTER (accepted AND column_to_update = 'city_id') AS new_city
    FROM checked GROUP BY row_key
)
SELECT customer_id, coalesce(new_name, customer_name) AS customer_name, coalesce(new_segment, segment_id) AS segment_id,
       coalesce(new_city, city_id) AS city_id, coalesce(applied, 0) AS applied_count, coalesce(refused, 0) AS refused_count
FROM wh_customer LEFT JOIN changes USING (customer_id)
