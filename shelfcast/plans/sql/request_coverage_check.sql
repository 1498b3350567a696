SELECT row_id, date IS NOT NULL AS valid_date,
       date IS NOT NULL AND coalesce(date > (SELECT max(date) FROM daily), true) AS after_history,
       EXISTS (FROM daily d WHERE d.item_id = r.item_id AND d.store_id = r.store_id AND d.date = r.date) AS leaks,
       EXISTS (FROM daily d WHERE d.item_id = r.item_id AND d.store_id = r.store_id) AS has_history,
       EXISTS (FROM products p WHERE p.item_id = r.item_id) AS in_catalog,
       EXISTS (FROM stores s WHERE s.store_id = r.store_id) AS in_stores,
       EXISTS (FROM logged_prices p WHERE p.item_id = r.item_id AND p.store_id = r.store_id) AS has_logged_price
FROM requests r
