SELECT item_id, store_id, month, month_mean, mean_of_months FROM month_means WHERE last_day = DATE '2024-09-30'
