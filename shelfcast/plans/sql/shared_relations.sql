WITH history AS (
    SELECT channel, line_id, date, item_id, store_id,
           if(isnan(quantity), NULL, quantity) AS quantity,
           if(isnan(price_base), NULL, price_base) AS price_base,
           if(isnan(sum_total), NULL, sum_total) AS sum_total
    FROM (SELECT 'offline' AS channel, * FROM offline_sales
          UNION ALL BY NAME
          SELECT 'online' AS channel, * FROM online_sales)
), series_sales AS (
    SELECT * FROM history WHERE item_id IS NOT NULL AND store_id IS NOT NULL
), daily AS (
    SELECT date, store_id, item_id, coalesce(sum(quantity), 0) AS quantity, median(price_base) AS price_base,
           avg(price_base) AS price_mean, count(*) AS row_count
    FROM series_sales WHERE date IS NOT NULL GROUP BY ALL
), recent_sales AS (
    SELECT d.date, d.store_id, d.item_id, d.quantity, d.price_base,
           max(e.quantity) FILTER (d.date - e.date = 1) AS lag_1,
           max(e.quantity) FILTER (d.date - e.date = 7) AS lag_7,
           max(e.quantity) FILTER (d.date - e.date = 30) AS lag_30,
           avg(e.quantity) FILTER (d.date - e.date <= 7) AS mean_7,
           avg(e.quantity) AS mean_30
    FROM daily d
    LEFT JOIN daily e ON e.item_id = d.item_id AND e.store_id = d.store_id AND e.date < d.date AND e.date >= d.date - 30
    GROUP BY ALL
), products AS (
    SELECT item_id, coalesce(dept_name, 'Unknown') AS dept_name, coalesce(class_name, 'Unknown') AS class_name,
           coalesce(subclass_name, 'Unknown') AS subclass_name,
           if(isnan(weight_volume), NULL, weight_volume) AS weight_volume,
           if(isnan(weight_netto), NULL, weight_netto) AS weight_netto,
           if(isnan(fatness), NULL, fatness) AS fatness
    FROM product_catalog
), enriched AS (
    SELECT history.*, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
           (isodow(date) - 1)::INT AS day_of_week, dept_name, class_name, format, city
    FROM history LEFT JOIN products USING (item_id) LEFT JOIN stores USING (store_id)
), categorised AS (
    SELECT dimension, category, quantity
    FROM enriched UNPIVOT (category FOR dimension IN (channel, dept_name, class_name, format, city))
), trimmed AS (
    SELECT * FROM history
    WHERE quantity BETWEEN (SELECT quantile_cont(quantity, 0.01) FROM history)
                       AND (SELECT quantile_cont(quantity, 0.99) FROM history)
), staged AS (
    SELECT 'all' AS stage, * FROM history UNION ALL SELECT 'trimmed', * FROM trimmed
), monthly_activity AS (
    SELECT date_trunc('month', date)::DATE AS month_start, sum(quantity) AS total_quantity,
           count(DISTINCT store_id) AS active_stores, count(DISTINCT item_id) AS active_items
    FROM trimmed WHERE date IS NOT NULL GROUP BY ALL
), item_totals AS (
    SELECT item_id, coalesce(sum(quantity), 0) AS total
    FROM history WHERE channel = 'offline' AND item_id IS NOT NULL GROUP BY ALL
), series_statistics AS (
    SELECT item_id, store_id, avg(quantity) AS qty_mean, stddev_samp(quantity) AS qty_std, max(quantity) AS qty_max,
           avg(price_base) AS price_mean, stddev_samp(price_base) AS price_std
    FROM series_sales GROUP BY ALL
), requests AS (
    SELECT row_id, item_id, store_id,
           CASE WHEN regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND NOT ends_with(date, '0000')
                THEN try_strptime(date, '%d.%m.%Y')::DATE END AS date
    FROM forecast_requests
), forecast AS (
    SELECT row_id, if(isnan(quantity), NULL, quantity) AS quantity FROM submitted_forecast
), logged_prices AS (
    SELECT item_id, store_id, date AS price_date, price
    FROM price_history
    WHERE date IS NOT NULL AND item_id IS NOT NULL AND store_id IS NOT NULL AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY item_id, store_id ORDER BY date DESC, price DESC) = 1
), daily_prices AS (
    SELECT item_id, dept_name, class_name, price_base
    FROM daily LEFT JOIN products USING (item_id) WHERE price_base IS NOT NULL
), known_sales AS (
    -- The baselines are fitted twice: to test them on September, and to forecast October.
    SELECT DATE '2024-08-31' AS last_day, * FROM series_sales WHERE date <= DATE '2024-08-31'
    UNION ALL
    SELECT DATE '2024-09-30', * FROM series_sales WHERE date IS NOT NULL
), averages AS (
    SELECT last_day, item_id, store_id, avg(quantity) AS mean_quantity, median(quantity) AS median_quantity,
           count(quantity) AS sale_rows
    FROM known_sales WHERE date BETWEEN DATE '2023-12-01' AND last_day GROUP BY ALL
), month_means AS (
    SELECT *, avg(month_mean) OVER (PARTITION BY last_day, item_id, store_id) AS mean_of_months
    FROM (SELECT last_day, item_id, store_id, month(date)::INT AS month, avg(quantity) AS month_mean
          FROM known_sales WHERE quantity IS NOT NULL GROUP BY ALL)
), baselines AS (
    SELECT row_id, actual, coalesce(mean_quantity, 0) AS mean_quantity, coalesce(median_quantity, 0) AS median_quantity,
           coalesce(sale_rows, 0) AS sale_rows,
           CASE WHEN month_mean IS NOT NULL THEN 'month'
                WHEN pooled IS NOT NULL AND month IS NOT NULL THEN 'series' ELSE 'none' END AS source,
           if(source = 'none', 0, greatest(coalesce(month_mean, pooled), 0)) AS month_quantity
    FROM (SELECT DATE '2024-09-30' AS last_day, item_id, store_id, month(date) AS month, row_id, NULL AS actual
          FROM requests
          UNION ALL
          SELECT DATE '2024-08-31', item_id, store_id, month(date), NULL, quantity
          FROM daily WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30')
    LEFT JOIN averages USING (last_day, item_id, store_id)
    LEFT JOIN month_means USING (last_day, item_id, store_id, month)
    LEFT JOIN (SELECT last_day, item_id, store_id, avg(month_mean) AS pooled FROM month_means GROUP BY ALL)
        USING (last_day, item_id, store_id)
), baseline_scores AS (
    SELECT model, count(actual) AS row_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           1 - avg(error * error) / nullif(var_pop(actual), 0) AS r2
    FROM (VALUES ('mean'), ('median'), ('month')) models(model)
    LEFT JOIN (SELECT unnest(['mean', 'median', 'month']) AS model, actual,
                      unnest([mean_quantity, median_quantity, month_quantity]) - actual AS error
               FROM baselines WHERE actual IS NOT NULL) USING (model)
    GROUP BY ALL
)
