WITH quartiles AS (
    SELECT stage, channel, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.5) AS q2,
           quantile_cont(quantity, 0.75) AS q3
    FROM staged GROUP BY ALL
)
SELECT stage, channel, count(*) AS row_count, q1, q2, q3, min(quantity) FILTER (NOT outlier) AS whisker_low,
       max(quantity) FILTER (NOT outlier) AS whisker_high, count(*) FILTER (outlier) AS outlier_count
FROM (SELECT *, greatest(q1 - quantity, quantity - q3) > 1.5 * (q3 - q1) + 1e-6 AS outlier
      FROM staged JOIN quartiles USING (stage, channel) WHERE quantity IS NOT NULL)
GROUP BY ALL
