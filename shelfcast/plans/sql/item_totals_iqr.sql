SELECT count(*) AS item_count, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3, q3 - q1 AS iqr
FROM item_totals
