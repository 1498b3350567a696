WITH vectors AS (
    SELECT ['quantity', 'price_base', 'year', 'month', 'day', 'day_of_week',
            'lag_1', 'lag_7', 'lag_30', 'mean_7', 'mean_30'] AS names,
           [quantity, price_base, year(date), month(date), day(date), isodow(date) - 1,
            lag_1, lag_7, lag_30, mean_7, mean_30] AS numbers
    FROM (SELECT * FROM recent_sales UNION ALL BY NAME SELECT NULL AS item_id)
), pairs AS (
    SELECT feature, other, b,
           CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
                 AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL) THEN corr(x, y) END AS correlation
    FROM (SELECT feature, a, x, unnest(names) AS other, unnest(range(11)) AS b, unnest(numbers) AS y
          FROM (SELECT *, unnest(names) AS feature, unnest(range(11)) AS a, unnest(numbers) AS x FROM vectors))
    WHERE b < a GROUP BY ALL
), closest AS (
    SELECT feature, other AS closest_feature, correlation AS closest_correlation
    FROM pairs WHERE b > 0 AND correlation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(abs(correlation), 12) DESC, b) = 1
)
SELECT feature, correlation AS target_correlation, closest_feature, closest_correlation,
       coalesce(abs(closest_correlation) >= 0.9, false) AS is_redundant
FROM pairs LEFT JOIN closest USING (feature) WHERE other = 'quantity'
