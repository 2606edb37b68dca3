SELECT delivery_no, coalesce(reject_reason, CASE
           WHEN list_max(list_transform([region, product_id, category, sub_category], lambda t: length(rtrim(t, ' ')))) > 50
             OR length(rtrim(product_name, ' ')) > 255 THEN 'length'
           WHEN NOT regexp_full_match(product_id, '[A-Z]{3}-[A-Z]{2}-[0-9]{8}') THEN 'id_format'
           WHEN quantity + sales + profit IS NULL THEN 'not_null'
           WHEN sales > 0 AND abs(profit) * 100 >= sales * 999.995 THEN 'margin_overflow'
           ELSE 'loaded'
       END) AS fate,
       count(*) AS records, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales), 0)::DECIMAL(20,4) AS sales, coalesce(sum(profit), 0)::DECIMAL(20,4) AS profit
FROM checked_feed GROUP BY delivery_no, fate
