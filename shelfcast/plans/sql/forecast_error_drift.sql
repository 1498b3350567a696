WITH frozen AS (
    SELECT item_id, store_id, avg(quantity) AS prediction
    FROM series_sales WHERE date BETWEEN DATE '2023-12-01' AND DATE '2024-06-30' GROUP BY ALL
), errors AS (
    SELECT date_trunc('week', date)::DATE AS week_start, coalesce(prediction, 0) - quantity AS error
    FROM daily LEFT JOIN frozen USING (item_id, store_id) WHERE date >= DATE '2024-07-01'
)
SELECT *, rmse / nullif(first(rmse) OVER (ORDER BY week_start), 0) AS rmse_ratio
FROM (SELECT week_start, count(*) AS row_count, avg(error) AS bias, sqrt(avg(error * error)) AS rmse
      FROM errors GROUP BY ALL)
