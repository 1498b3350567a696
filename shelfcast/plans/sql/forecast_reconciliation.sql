SELECT 'missing' AS kind, count(*) AS id_count, coalesce(min(row_id, 5), []) AS first_ids
FROM (SELECT row_id FROM requests EXCEPT SELECT row_id FROM forecast)
UNION ALL
SELECT 'extra', count(row_id), coalesce(min(row_id, 5), [])
FROM (SELECT row_id FROM forecast EXCEPT SELECT row_id FROM requests)
