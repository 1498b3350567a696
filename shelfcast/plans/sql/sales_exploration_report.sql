SELECT measure, count(value) AS months, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT total_quantity, active_stores::DOUBLE AS active_stores, active_items::DOUBLE AS active_items
      FROM monthly_activity
      UNION ALL SELECT NULL, NULL, NULL)
UNPIVOT INCLUDE NULLS (value FOR measure IN (total_quantity, active_stores, active_items))
GROUP BY ALL
