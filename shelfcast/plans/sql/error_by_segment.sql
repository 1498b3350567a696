SELECT level, segment, count(*) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       100 * avg(abs(error / quantity)) FILTER (abs(quantity) >= 0.0005) AS mape
FROM (SELECT quantity, coalesce(mean_quantity, 0) - quantity AS error, unnest(['overall', 'store', 'dept']) AS level,
             unnest(['all', store_id::VARCHAR, coalesce(dept_name, 'Unknown')]) AS segment
      FROM daily LEFT JOIN (SELECT * FROM averages WHERE last_day = DATE '2024-08-31') USING (item_id, store_id)
      LEFT JOIN products USING (item_id)
      WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30')
GROUP BY ALL
