SELECT store_id, item_id, mean_quantity AS monthly_avg, median_quantity FROM averages WHERE last_day = DATE '2024-09-30'
