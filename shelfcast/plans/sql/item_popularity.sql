SELECT *, total_quantity / nullif(sum(total_quantity) OVER (), 0) AS popularity
FROM (SELECT item_id, avg(quantity) AS mean_quantity, coalesce(sum(quantity), 0) AS total_quantity
      FROM history WHERE item_id IS NOT NULL GROUP BY ALL)
