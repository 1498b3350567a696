SELECT date, store_id, item_id, quantity, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       (isodow(date) - 1)::INT AS day_of_week, isodow(date) >= 6 AS is_weekend,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'winter' WHEN month(date) <= 5 THEN 'spring'
            WHEN month(date) <= 8 THEN 'summer' ELSE 'autumn' END AS season,
       date IN (SELECT date FROM holidays) AS is_holiday
FROM daily
