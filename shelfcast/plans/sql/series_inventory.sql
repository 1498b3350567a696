SELECT item_id, store_id, count(*) FILTER (channel = 'offline') AS offline_rows,
       count(*) FILTER (channel = 'online') AS online_rows, count(DISTINCT date) AS sale_days,
       min(date) AS first_date, max(date) AS last_date
FROM series_sales GROUP BY ALL
