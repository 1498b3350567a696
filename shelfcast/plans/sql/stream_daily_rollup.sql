SELECT date, store_id, item_id, quantity, price_mean, row_count FROM daily
