SELECT unnest(['total_predictions', 'missing', 'count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max',
               'negative', 'zero', 'above_1000']) AS metric,
       unnest([count(*), count(*) - count(quantity), count(quantity), avg(quantity), stddev_samp(quantity),
               min(quantity), quantile_cont(quantity, 0.25), quantile_cont(quantity, 0.5),
               quantile_cont(quantity, 0.75), max(quantity), count(*) FILTER (quantity < 0),
               count(*) FILTER (quantity = 0), count(*) FILTER (quantity > 1000)]) AS value
FROM forecast
UNION ALL
SELECT unnest(['total_requests', 'distinct_row_id', 'distinct_item_id', 'distinct_store_id', 'distinct_date']),
       unnest([count(*), count(DISTINCT row_id), count(DISTINCT nullif(item_id, '')), count(DISTINCT store_id),
               count(DISTINCT nullif(date, ''))])
FROM forecast_requests
