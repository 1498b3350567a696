SELECT level, group_key, count(*) AS row_count, coalesce(sum(quantity), 0) AS total_quantity,
       avg(quantity) AS mean_quantity, avg(price_base) AS mean_price
FROM (SELECT quantity, price_base, unnest(['store', 'dept', 'class', 'month']) AS level,
             unnest([store_id::VARCHAR, dept_name, class_name, strftime(date, '%Y-%m')]) AS group_key
      FROM enriched)
WHERE group_key IS NOT NULL GROUP BY ALL
