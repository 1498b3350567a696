SELECT date, store_id, item_id, quantity, price_base, price_mean FROM daily
