SELECT *, row_number() OVER (ORDER BY rmse, model)::INT AS rank FROM baseline_scores
