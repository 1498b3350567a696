SELECT date, store_id, item_id, quantity, lag_1, lag_7, lag_30 FROM recent_sales
