WITH compared AS (
    SELECT false AS requested, date, store_id, item_id
    FROM daily WHERE date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
    UNION ALL
    SELECT true, date, store_id, item_id
    FROM requests WHERE date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL
), counts AS (
    SELECT dimension, category, count(*) FILTER (NOT requested) AS reference_count,
           count(*) FILTER (requested) AS current_count
    FROM (SELECT requested, unnest(['store', 'dept', 'day_of_week']) AS dimension,
                 unnest([store_id::VARCHAR, coalesce(dept_name, 'Unknown'), (isodow(date) - 1)::VARCHAR]) AS category
          FROM compared LEFT JOIN products USING (item_id))
    GROUP BY ALL
)
SELECT * EXCLUDE (r, c), (c - r) * ln(c / r) AS psi
FROM (SELECT *, greatest(reference_count / nullif(sum(reference_count) OVER (PARTITION BY dimension), 0), 0.0001) AS r,
             greatest(current_count / nullif(sum(current_count) OVER (PARTITION BY dimension), 0), 0.0001) AS c
      FROM counts)
