WITH ranges AS (SELECT stage, min(quantity) AS lo, max(quantity) AS hi FROM staged GROUP BY ALL HAVING lo IS NOT NULL),
counts AS (
    SELECT stage, if(lo = hi, 0, least(floor(50 * (quantity - lo) / (hi - lo)), 49))::INT AS bin, count(*) AS found
    FROM staged JOIN ranges USING (stage) WHERE quantity IS NOT NULL GROUP BY ALL
)
SELECT stage, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       coalesce(found, 0) AS row_count
FROM (SELECT *, unnest(range(if(lo = hi, 1, 50)))::INT AS bin FROM ranges) LEFT JOIN counts USING (stage, bin)
