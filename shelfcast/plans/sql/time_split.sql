SELECT *, bool_or(split = 'train') OVER (PARTITION BY item_id, store_id) AS seen_in_train
FROM (SELECT date, store_id, item_id, quantity, price_base,
             if(date >= date_trunc('month', max(date) OVER ()), 'validation', 'train') AS split
      FROM daily)
