SELECT channel, line_id, coalesce(qty_mean, avg(qty_mean) OVER ()) AS qty_mean, coalesce(qty_std, 0) AS qty_std,
       coalesce(qty_max, avg(qty_max) OVER ()) AS qty_max,
       coalesce(price_mean, avg(price_mean) OVER ()) AS price_mean, coalesce(price_std, 0) AS price_std
FROM history LEFT JOIN series_statistics USING (item_id, store_id)
