SELECT row_id, coalesce(logged, by_item, by_dept, overall) AS price,
       CASE WHEN logged IS NOT NULL THEN 'last' WHEN by_item IS NOT NULL THEN 'item'
            WHEN by_dept IS NOT NULL THEN 'dept' WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS price_source
FROM (SELECT row_id, price AS logged, by_item, by_dept, (SELECT median(price_base) FROM daily_prices) AS overall
      FROM requests LEFT JOIN logged_prices USING (item_id, store_id) LEFT JOIN products USING (item_id)
      LEFT JOIN (SELECT item_id, median(price_base) AS by_item FROM daily_prices GROUP BY ALL) USING (item_id)
      LEFT JOIN (SELECT dept_name, median(price_base) AS by_dept FROM daily_prices GROUP BY ALL) USING (dept_name))
