SELECT date, store_id, item_id, quantity, price_base, month(date)::INT AS month, (isodow(date) - 1)::INT AS day_of_week,
       date IN (SELECT date FROM holidays) AS is_holiday, offers IS NOT NULL AS is_promoted,
       lag_1, lag_7, lag_30, mean_7, mean_30,
       coalesce(dept_name, 'Unknown') AS dept_name, coalesce(class_name, 'Unknown') AS class_name,
       coalesce(subclass_name, 'Unknown') AS subclass_name, coalesce(format, 'Unknown') AS format,
       coalesce(city, 'Unknown') AS city,
       if(date >= date_trunc('month', max(date) OVER ()), 'validation', 'train') AS split
FROM recent_sales LEFT JOIN products USING (item_id) LEFT JOIN stores USING (store_id)
LEFT JOIN (SELECT date, store_id, item_id, count(*) AS offers FROM discounts_history GROUP BY ALL)
    USING (date, store_id, item_id)
