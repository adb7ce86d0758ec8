SELECT *, count() AS row_count
FROM (
    SELECT 'vertical' AS column_name, vertical AS value FROM leads
    UNION ALL SELECT 'source', source FROM leads
    UNION ALL SELECT 'region', region FROM leads
    UNION ALL SELECT 'status', status FROM conversions
)
GROUP BY ALL
