WITH weights AS (
    SELECT model, strength / sum(strength) OVER () AS weight
    FROM (SELECT model, if(min(coalesce(rmse, 0)) OVER () = 0, (coalesce(rmse, 0) = 0)::DOUBLE, 1 / rmse) AS strength
          FROM baseline_scores)
)
SELECT row_id, mean_quantity, median_quantity, month_quantity,
       mean_quantity * (SELECT weight FROM weights WHERE model = 'mean')
       + median_quantity * (SELECT weight FROM weights WHERE model = 'median')
       + month_quantity * (SELECT weight FROM weights WHERE model = 'month') AS quantity
FROM baselines WHERE row_id IS NOT NULL
