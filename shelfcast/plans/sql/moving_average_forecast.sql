SELECT row_id, coalesce(week_mean, 0) AS quantity_7, coalesce(month_mean, 0) AS quantity_30
FROM requests
LEFT JOIN (SELECT item_id, store_id, avg(quantity) FILTER (date >= DATE '2024-09-24') AS week_mean,
                  avg(quantity) AS month_mean
           FROM daily WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30' GROUP BY ALL) USING (item_id, store_id)
