SELECT item_id, store_id, date, greatest(quantity, 0.01) AS quantity, month(date)::INT AS month,
       (isodow(date) - 1)::INT AS day_of_week
FROM daily SEMI JOIN requests USING (item_id, store_id)
