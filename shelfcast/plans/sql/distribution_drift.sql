WITH samples AS (
    SELECT * FROM (
        SELECT 'quantity' AS subject, date >= DATE '2024-09-01' AS recent, quantity AS value FROM history
        UNION ALL SELECT 'price_base', date >= DATE '2024-09-01', price_base FROM history
        UNION ALL SELECT 'forecast', false, quantity FROM history WHERE date < DATE '2024-09-01'
        UNION ALL SELECT 'forecast', true, quantity FROM forecast
    ) WHERE recent IS NOT NULL AND value IS NOT NULL
), deciles AS (
    SELECT subject, list_distinct([sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)]) AS edges
    FROM (SELECT subject, list(value ORDER BY value) AS sorted FROM samples WHERE NOT recent GROUP BY ALL)
), bins AS (
    SELECT subject, len([edge FOR edge IN edges IF edge < value]) AS bin,
           count(*) FILTER (NOT recent) AS earlier_rows, count(*) FILTER (recent) AS recent_rows
    FROM samples LEFT JOIN deciles USING (subject) GROUP BY ALL
), shares AS (
    SELECT *, greatest(earlier_rows / nullif(sum(earlier_rows) OVER (PARTITION BY subject), 0), 0.0001) AS r,
           greatest(recent_rows / nullif(sum(recent_rows) OVER (PARTITION BY subject), 0), 0.0001) AS c
    FROM bins
)
SELECT subject, coalesce(sum(earlier_rows), 0)::BIGINT AS reference_count,
       coalesce(sum(recent_rows), 0)::BIGINT AS current_count,
       if(reference_count > 0 AND current_count > 0, sum((c - r) * ln(c / r)), NULL) AS psi
FROM (VALUES ('quantity'), ('price_base'), ('forecast')) subjects(subject) LEFT JOIN shares USING (subject)
GROUP BY subject
