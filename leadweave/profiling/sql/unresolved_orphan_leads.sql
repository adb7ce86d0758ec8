SELECT
    o.conversion_id, o.email_normalized, o.signed_date,
    l.email_normalized IS NOT NULL AS lead_found, l.lead_id, l.created_date
FROM (
    SELECT DISTINCT * FROM {{orphan_prior_lead_counts}}
    WHERE prior_lead_count = 0 AND signed_date IS NOT NULL
) o
LEFT JOIN {{stg_leads}} l ON l.email_normalized = o.email_normalized
