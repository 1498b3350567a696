SELECT channel, line_id, series_rank, item_id, store_id, date, quantity
FROM history
JOIN (SELECT item_id, store_id, row_number() OVER (ORDER BY min(row_id))::INT AS series_rank
      FROM requests WHERE item_id IS NOT NULL AND store_id IS NOT NULL GROUP BY item_id, store_id)
    USING (item_id, store_id)
WHERE series_rank <= 100
