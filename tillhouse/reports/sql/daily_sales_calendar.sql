WITH calendar AS (
    SELECT region_name, unnest(generate_series(DATE '2023-12-31', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT DISTINCT region_name FROM regions)
), daily AS (
    SELECT region_name, order_date, count(*) AS line_count, sum(sales) AS sales FROM view_rows GROUP BY ALL
)
SELECT calendar_date, calendar.region_name, isodow(calendar_date) <= 5 AS is_weekday,
       coalesce(sum(line_count) FILTER (order_date = calendar_date), 0)::BIGINT AS line_count,
       round(coalesce(sum(sales) FILTER (order_date = calendar_date), 0), 2)::DECIMAL(18,2) AS total_sales,
       round(coalesce(sum(sales), 0), 2)::DECIMAL(18,2) AS sales_7_days
FROM calendar
LEFT JOIN daily ON daily.region_name = calendar.region_name AND order_date BETWEEN calendar_date - 6 AND calendar_date
GROUP BY ALL
