WITH areas AS (SELECT store_id, area FROM stores WHERE NOT isnan(area))
SELECT channel, line_id,
       1 + (price_base > p[1])::INT + (price_base > p[2])::INT + (price_base > p[3])::INT AS price_band,
       1 + (area > a[1])::INT + (area > a[2])::INT + (area > a[3])::INT AS size_band
FROM (SELECT *, (SELECT quantile_cont(price_base, [0.25, 0.5, 0.75]) FROM history) AS p,
             (SELECT quantile_cont(area, [0.25, 0.5, 0.75]) FROM areas) AS a
      FROM history LEFT JOIN areas USING (store_id))
