WITH groups AS (
    SELECT ship_mode_name, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           count(*) FILTER (ship_date IS NULL) AS unshipped_count, count(*) FILTER (ship_date < order_date) AS early_count,
           list_sort(list((ship_date - order_date)::INT) FILTER (ship_date >= order_date)) AS days
    FROM (SELECT DISTINCT * FROM wh_order) JOIN ship_modes USING (ship_mode_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (days), list_avg(days) AS mean_days, days[ceil(0.5 * len(days))::BIGINT] AS median_days,
       days[ceil(0.95 * len(days))::BIGINT] AS p95_days, list_max(days) AS max_days
FROM groups
