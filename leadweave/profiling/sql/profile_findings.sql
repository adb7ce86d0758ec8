WITH l AS {{stg_leads}}, c AS {{stg_conversions}}, o AS {{orphans}}, texts AS (
    SELECT email_raw, email_normalized, created_at_raw AS day_text FROM l
    UNION ALL
    SELECT email_raw, email_normalized, signed_date_raw FROM c
)
SELECT 'missing_lead_id' AS finding, 'high' AS severity, count() AS affected FROM c WHERE lead_id IS NULL
UNION ALL SELECT 'unknown_lead_id', 'high', count(lead_id) FROM o
UNION ALL SELECT 'repeated_lead_id', 'high', count(lead_id)
    FROM (SELECT lead_id FROM l GROUP BY lead_id HAVING count() > 1)
UNION ALL SELECT 'copied_conversion', 'high', count() - count(DISTINCT c) FROM c
UNION ALL SELECT 'negative_premium', 'high', count() FROM c WHERE premium < 0
UNION ALL SELECT 'only_future_leads', 'high', count() FROM o
    WHERE signed_date < (SELECT min(created_date) FROM l WHERE l.email_normalized = o.email_normalized)
UNION ALL SELECT 'missing_vertical', 'medium', count() FROM l WHERE vertical_raw IS NULL
UNION ALL SELECT 'missing_premium', 'medium', count() FROM c WHERE premium_raw IS NULL
UNION ALL SELECT 'decimal_comma', 'medium', count() FROM c WHERE contains(premium_raw, ',')
UNION ALL SELECT 'untidy_email', 'medium', count() FROM texts WHERE email_raw <> email_normalized
UNION ALL SELECT 'mixed_date_format', 'medium', count() FROM texts
    WHERE NOT regexp_full_match(day_text, '\d{4}-\d\d-\d\d')
UNION ALL SELECT 'missing_region', 'low', count() FROM l WHERE region_raw IS NULL
UNION ALL SELECT 'untidy_status', 'low', count() FROM c WHERE status_raw <> status
