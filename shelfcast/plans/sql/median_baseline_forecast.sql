SELECT row_id, median_quantity AS quantity FROM baselines WHERE row_id IS NOT NULL
