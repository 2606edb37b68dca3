SELECT region, product_id, category, sub_category, product_name, sales, quantity, profit,
       reject_reason IS NULL AS is_valid, reject_reason
FROM checked_feed
