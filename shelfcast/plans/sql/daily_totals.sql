SELECT date, coalesce(sum(quantity), 0) AS total_quantity
FROM history WHERE channel = 'offline' AND date IS NOT NULL GROUP BY ALL
