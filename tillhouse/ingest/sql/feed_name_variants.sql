SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling) AS usual_spelling,
       count(*) AS feed_rows
FROM (SELECT unnest(['region', 'category', 'sub_category']) AS column_name, unnest([region, category, sub_category]) AS spelling FROM staged)
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
