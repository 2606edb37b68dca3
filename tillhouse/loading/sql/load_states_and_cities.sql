WITH new_states AS (
    SELECT (SELECT coalesce(max(state_id), 0) FROM wh_state) + row_number() OVER (ORDER BY state_name) AS state_id, state_name, region
    FROM (SELECT DISTINCT region, concat(region, ' State') AS state_name FROM staged)
    WHERE length(state_name) <= 50 AND state_name NOT IN (
        SELECT state_name FROM wh_state WHERE country_id = (SELECT min(country_id) FROM countries WHERE country_name = 'United States')
    )
), new_cities AS (
    SELECT concat(state_name, ' City') AS city_name, state_id
    FROM (SELECT state_id, state_name FROM wh_state UNION ALL SELECT state_id, state_name FROM new_states)
    EXCEPT SELECT city_name, state_id FROM wh_city
)
SELECT 'state' AS table_name, state_id AS member_id, state_name AS member_name, state_id, region AS region_name FROM new_states
UNION ALL
SELECT 'city', (SELECT coalesce(max(city_id), 0) FROM wh_city) + row_number() OVER (ORDER BY city_name, state_id), city_name, state_id, NULL
FROM new_cities WHERE length(city_name) <= 100
