SELECT exported_at::DATE AS export_date, count(*) - count(reject_reason) AS valid_records, count(reject_reason) AS invalid_records,
       coalesce(sum(sales) FILTER (reject_reason IS NULL), 0)::DECIMAL(20,4) AS valid_sales
FROM checked_feed GROUP BY export_date
