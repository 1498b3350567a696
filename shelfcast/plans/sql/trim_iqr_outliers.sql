SELECT * EXCLUDE (q, p)
FROM (SELECT *, (SELECT quantile_cont(quantity, [0.25, 0.75]) FROM history) AS q,
             (SELECT quantile_cont(price_base, [0.25, 0.75]) FROM history) AS p
      FROM history)
WHERE coalesce(greatest(q[1] - quantity, quantity - q[2]) <= 1.5 * (q[2] - q[1]) + 1e-6, true)
  AND coalesce(greatest(p[1] - price_base, price_base - p[2]) <= 1.5 * (p[2] - p[1]) + 1e-6, true)
