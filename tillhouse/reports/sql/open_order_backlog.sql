WITH calendar AS (
    SELECT ship_mode_name, unnest(generate_series(DATE '2023-12-31', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT DISTINCT ship_mode_name FROM ship_modes)
), spans AS (
    SELECT ship_mode_name, order_date, ship_date, count(*) AS n
    FROM (SELECT DISTINCT * FROM wh_order) JOIN ship_modes USING (ship_mode_id)
    WHERE order_date IS NOT NULL AND (ship_date < order_date) IS NOT TRUE GROUP BY ALL
)
SELECT calendar_date, ship_mode_name,
       coalesce(sum(n) FILTER (order_date = calendar_date), 0)::BIGINT AS placed_count,
       coalesce(sum(n) FILTER (ship_date = calendar_date), 0)::BIGINT AS shipped_count,
       coalesce(sum(n) FILTER (order_date <= calendar_date AND (ship_date <= calendar_date) IS NOT TRUE), 0)::BIGINT AS open_count
FROM calendar LEFT JOIN spans USING (ship_mode_name)
GROUP BY ALL
