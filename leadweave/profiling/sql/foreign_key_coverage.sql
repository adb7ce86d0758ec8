SELECT
    count() - count(lead_id) AS missing_count,
    count(lead_id) AS dangling_count,
    (SELECT count() FROM conversions) - count() AS valid_count
FROM {{orphans}}
