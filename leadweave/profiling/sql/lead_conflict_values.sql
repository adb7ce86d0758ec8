SELECT
    lead_id, attribute, value, count() AS record_count,
    count() > sum(count()) OVER dispute / 2 AS is_majority
FROM (SELECT * REPLACE (created_date::VARCHAR AS created_date) FROM {{stg_leads}})
UNPIVOT (value FOR attribute IN (email_normalized, vertical, source, created_date, region))
WHERE lead_id IS NOT NULL
GROUP BY lead_id, attribute, value
WINDOW dispute AS (PARTITION BY lead_id, attribute)
QUALIFY count() OVER dispute > 1
