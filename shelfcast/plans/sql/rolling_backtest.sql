WITH cutoffs AS (SELECT (DATE '2024-04-01' + INTERVAL (step) MONTH)::DATE AS cutoff FROM range(6) steps(step)),
means AS (
    SELECT cutoff, item_id, store_id, avg(quantity) AS prediction
    FROM series_sales JOIN cutoffs ON date >= cutoff - INTERVAL 10 MONTH AND date < cutoff GROUP BY ALL
)
SELECT cutoff, count(quantity) AS row_count, count(quantity) - count(prediction) AS cold_rows,
       sqrt(avg(pow(coalesce(prediction, 0) - quantity, 2))) AS rmse,
       avg(abs(coalesce(prediction, 0) - quantity)) AS mae
FROM cutoffs LEFT JOIN (SELECT *, date_trunc('month', date)::DATE AS cutoff FROM daily) USING (cutoff)
LEFT JOIN means USING (cutoff, item_id, store_id)
GROUP BY ALL
