SELECT delivery_no, count(*) - count(reject_reason) AS valid_records, count(reject_reason) AS invalid_records
FROM checked_feed GROUP BY delivery_no
UNION ALL
SELECT NULL, count(*) - count(reject_reason), count(reject_reason) FROM checked_feed
