SELECT item_id, store_id, previous + 1 AS gap_start, date - 1 AS gap_end, (date - previous - 1)::INT AS missing_days
FROM (SELECT *, lag(date) OVER (PARTITION BY item_id, store_id ORDER BY date) AS previous FROM daily)
WHERE date - previous > 1
