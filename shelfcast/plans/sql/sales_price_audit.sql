SELECT channel, line_id, shelf_price, promo_price,
       CASE WHEN abs(price_base - coalesce(promo_price, shelf_price)) < 0.005 THEN 'match'
            WHEN price_base < coalesce(promo_price, shelf_price) THEN 'below'
            WHEN price_base > coalesce(promo_price, shelf_price) THEN 'above'
            ELSE 'unknown' END AS price_status,
       abs(sum_total - quantity * price_base) <= 0.01 AS amount_matches
FROM (SELECT *,
             (SELECT arg_max(price, (p.date, price)) FROM price_history p
              WHERE p.item_id = h.item_id AND p.store_id = h.store_id AND p.date <= h.date
                AND NOT isnan(price)) AS shelf_price,
             (SELECT min(d.promo_price) FROM discounts_history d
              WHERE d.item_id = h.item_id AND d.store_id = h.store_id AND d.date = h.date
                AND NOT isnan(d.promo_price)) AS promo_price
      FROM history h)
