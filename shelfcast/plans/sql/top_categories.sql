SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY avg(quantity) DESC, category)::INT AS rank,
       category, avg(quantity) AS mean_quantity
FROM categorised WHERE quantity IS NOT NULL GROUP BY dimension, category
QUALIFY rank <= 5
