SELECT row_id, coalesce(floored, avg(floored) OVER ()) AS quantity, floored IS NULL AS was_filled
FROM (SELECT row_id, if(quantity < 0, 0, quantity) AS floored FROM forecast)
