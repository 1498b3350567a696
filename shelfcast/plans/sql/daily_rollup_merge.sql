WITH arrivals AS (
    SELECT *, coalesce(line_id >= min(line_id) FILTER (date >= cutoff) OVER (PARTITION BY channel), false) AS is_new
    FROM (SELECT *, if(channel = 'offline', DATE '2024-09-01', DATE '2024-08-01') AS cutoff FROM history)
)
SELECT date, store_id, item_id, coalesce(sum(quantity), 0) AS quantity, median(price_base) AS price_base,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action
FROM arrivals WHERE date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
