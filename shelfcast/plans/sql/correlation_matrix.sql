WITH vectors AS (
    SELECT stage, ['quantity', 'price_base', 'sum_total', 'year', 'month', 'day', 'day_of_week'] AS names,
           [quantity, price_base, sum_total, year(date), month(date), day(date), isodow(date) - 1] AS numbers
    FROM (SELECT * FROM staged UNION ALL BY NAME SELECT unnest(['all', 'trimmed']) AS stage)
)
SELECT stage, column_a, column_b,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL)
             AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL) THEN corr(x, y) END AS correlation
FROM (SELECT stage, column_a, x, unnest(names) AS column_b, unnest(numbers) AS y
      FROM (SELECT *, unnest(names) AS column_a, unnest(numbers) AS x FROM vectors))
GROUP BY ALL
