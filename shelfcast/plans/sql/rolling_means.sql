SELECT date, store_id, item_id, quantity, mean_7, mean_30 FROM recent_sales
