SELECT *, row_number() OVER (PARTITION BY channel ORDER BY line_id)::INT AS rank, 'first' AS edge
FROM history QUALIFY rank <= 5
UNION ALL
SELECT *, row_number() OVER (PARTITION BY channel ORDER BY line_id DESC)::INT AS rank, 'last'
FROM history QUALIFY rank <= 5
