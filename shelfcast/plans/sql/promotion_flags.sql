SELECT date, store_id, item_id, quantity, count(line_id) > 0 AS is_promoted,
       min(if(isnan(promo_price), NULL, promo_price)) AS promo_price
FROM daily LEFT JOIN discounts_history USING (date, store_id, item_id) GROUP BY ALL
