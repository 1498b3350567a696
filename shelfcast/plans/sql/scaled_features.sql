SELECT channel, line_id,
       if(q.lo = q.hi, quantity - q.lo, (quantity - q.mean) / q.std) AS quantity_z,
       if(p.lo = p.hi, price_base - p.lo, (price_base - p.mean) / p.std) AS price_z,
       if(q.lo = q.hi, quantity - q.lo, (quantity - q.lo) / (q.hi - q.lo)) AS quantity_unit,
       if(p.lo = p.hi, price_base - p.lo, (price_base - p.lo) / (p.hi - p.lo)) AS price_unit
FROM (SELECT *,
             (SELECT {mean: avg(quantity), std: stddev_samp(quantity), lo: min(quantity), hi: max(quantity)}
              FROM history) AS q,
             (SELECT {mean: avg(price_base), std: stddev_samp(price_base), lo: min(price_base), hi: max(price_base)}
              FROM history) AS p
      FROM history)
