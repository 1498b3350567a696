SELECT item_id, dept_name, class_name, subclass_name,
       coalesce(weight_volume, median(weight_volume) OVER class, median(weight_volume) OVER dept,
                median(weight_volume) OVER ()) AS weight_volume,
       coalesce(weight_netto, median(weight_netto) OVER class, median(weight_netto) OVER dept,
                median(weight_netto) OVER ()) AS weight_netto,
       coalesce(fatness, median(fatness) OVER class, median(fatness) OVER dept,
                median(fatness) OVER ()) AS fatness
FROM products
WINDOW class AS (PARTITION BY dept_name, class_name), dept AS (PARTITION BY dept_name)
