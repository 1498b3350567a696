WITH counted AS (
    SELECT 'offline_sales' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT * FROM history WHERE channel = 'offline'))
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'online_sales' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT * FROM history WHERE channel = 'online'))
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'product_catalog' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM
          (SELECT c.* REPLACE (p.weight_volume AS weight_volume, p.weight_netto AS weight_netto, p.fatness AS fatness)
           FROM product_catalog c JOIN products p USING (item_id)))
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'stores' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM
          (SELECT * REPLACE (if(isnan(area), NULL, area) AS area) FROM stores))
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'price_history' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM
          (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM price_history))
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'discounts_history' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM
          (SELECT * REPLACE (if(isnan(promo_price), NULL, promo_price) AS promo_price) FROM discounts_history))
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'forecast_requests' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM forecast_requests)
    UNPIVOT (non_null_count FOR column_name IN (* EXCLUDE (row_count)))
)
SELECT table_name, column_name, replace(lower(data_type), 'varchar', 'string') AS data_type, row_count,
       non_null_count, row_count - non_null_count AS null_count
FROM counted JOIN information_schema.columns USING (table_name, column_name)
WHERE column_name <> 'line_id'
