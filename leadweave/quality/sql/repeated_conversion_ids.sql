SELECT *, count() AS record_count
FROM (
    SELECT 'staged' AS layer, conversion_id FROM conversions
    UNION ALL SELECT 'deduplicated', conversion_id FROM {{conversions_deduplicated}}
)
GROUP BY ALL
HAVING record_count > 1
