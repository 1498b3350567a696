SELECT dimension, category, avg(quantity) AS mean_quantity FROM categorised WHERE quantity IS NOT NULL GROUP BY ALL
