SELECT channel, column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT * FROM history UNION ALL BY NAME SELECT unnest(['offline', 'online']) AS channel)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (quantity, price_base, sum_total))
GROUP BY ALL
