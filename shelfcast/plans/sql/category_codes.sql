SELECT dimension AS column_name, category,
       (row_number() OVER (PARTITION BY dimension ORDER BY category) - 1)::INT AS code, count(*) AS row_count
FROM categorised GROUP BY dimension, category
