SELECT row_id, item_id, store_id, quantity, peak_quantity, last_sale,
       CASE WHEN quantity < 0 THEN 'negative'
            WHEN quantity > 2 * peak_quantity THEN 'above_peak'
            WHEN quantity > 0 AND DATE '2024-09-30' - last_sale >= 90 THEN 'discontinued'
            WHEN quantity = 0 AND DATE '2024-09-30' - last_sale < 90 THEN 'zero_while_selling' END AS rule
FROM forecast JOIN requests USING (row_id)
LEFT JOIN (SELECT item_id, store_id, max(quantity) AS peak_quantity, max(date) AS last_sale
           FROM daily WHERE quantity > 0 GROUP BY ALL) USING (item_id, store_id)
WHERE rule IS NOT NULL
