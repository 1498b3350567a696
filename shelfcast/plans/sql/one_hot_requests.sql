WITH indicators AS (
    SELECT row_id, unnest(['date=' || date, 'day_of_week=' || (isodow(date) - 1), 'item_id=' || item_id,
                           'month=' || month(date), 'store_id=' || store_id, 'year=' || year(date)]) AS feature
    FROM (SELECT * FROM requests UNION ALL BY NAME SELECT date, store_id, item_id FROM daily)
), vocabulary AS (
    SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_index
    FROM (SELECT feature FROM indicators WHERE row_id IS NULL UNION SELECT 'price_base')
)
SELECT row_id, feature, feature_index FROM indicators JOIN vocabulary USING (feature) WHERE row_id IS NOT NULL
