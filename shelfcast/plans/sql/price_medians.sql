SELECT level, group_key, sub_key, median(price_base) AS median_price, count(*) AS price_days
FROM (SELECT price_base, unnest(['item', 'dept_class', 'dept', 'overall']) AS level,
             unnest([item_id, dept_name, dept_name, '']) AS group_key, unnest(['', class_name, '', '']) AS sub_key
      FROM daily_prices)
WHERE group_key IS NOT NULL GROUP BY ALL
