WITH kept AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY channel ORDER BY line_id) <= 10000)
SELECT channel || '_sales' AS table_name, line_id::VARCHAR AS row_key FROM kept
UNION ALL SELECT 'product_catalog', item_id FROM product_catalog SEMI JOIN kept USING (item_id)
UNION ALL SELECT 'stores', store_id::VARCHAR FROM stores SEMI JOIN kept USING (store_id)
