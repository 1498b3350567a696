SELECT row_id, mean_quantity AS quantity FROM baselines WHERE row_id IS NOT NULL
