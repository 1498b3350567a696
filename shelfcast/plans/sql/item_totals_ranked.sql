SELECT item_id, round(total, 3) AS total_quantity, row_number() OVER (ORDER BY round(total, 3) DESC, item_id) AS rank
FROM item_totals
