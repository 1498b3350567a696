SELECT row_id, if(source = 'none', NULL, month_quantity) AS quantity, source FROM baselines WHERE row_id IS NOT NULL
