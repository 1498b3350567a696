SELECT channel, coalesce(strftime(date, '%Y-%m'), 'unknown') AS year_month, count(*) AS row_count,
       count(*) FILTER (h.item_id IS NULL OR h.store_id IS NULL) AS null_id_rows,
       count(*) FILTER (quantity IS NULL OR price_base IS NULL OR sum_total IS NULL) AS null_value_rows,
       count(*) FILTER (quantity <= 0) AS non_positive_rows,
       count(h.item_id) - count(p.item_id) AS unlisted_item_rows,
       count(h.store_id) - count(s.store_id) AS unlisted_store_rows,
       count(*) - count(DISTINCT (date, h.item_id, h.store_id, quantity, price_base, sum_total)) AS repeated_rows
FROM history h LEFT JOIN products p ON p.item_id = h.item_id LEFT JOIN stores s ON s.store_id = h.store_id
GROUP BY ALL
