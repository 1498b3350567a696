SELECT *, 100 * (total_quantity / nullif(lag(total_quantity) OVER (ORDER BY month_start), 0) - 1) AS growth_pct
FROM monthly_activity
