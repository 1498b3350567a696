SELECT row_id, mean_quantity AS quantity, sale_rows FROM baselines WHERE row_id IS NOT NULL
