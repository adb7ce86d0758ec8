WITH known AS {{leads_canonical}}
SELECT
    a.conversion_id,
    a.match_method,
    CASE
        WHEN a.lead_id IS NULL THEN 'no_lead_id'
        WHEN l.lead_id IS NULL THEN 'unknown_lead'
        WHEN a.email_normalized IS NULL OR l.email_normalized IS NULL THEN 'email_missing'
        WHEN a.email_normalized <> l.email_normalized THEN 'email_differs'
        WHEN a.signed_date IS NULL OR l.created_date IS NULL THEN 'date_missing'
        WHEN l.created_date > a.signed_date THEN 'lead_later'
    END AS direct_failure,
    CASE
        WHEN a.match_method = 'email_temporal' THEN NULL
        WHEN a.email_normalized IS NULL THEN 'no_email'
        WHEN a.signed_date IS NULL THEN 'no_date'
        WHEN a.email_normalized IN (SELECT email_normalized FROM known) THEN 'no_prior_lead'
        ELSE 'unknown_email'
    END AS fallback_failure
FROM {{conversion_attribution}} a
LEFT JOIN known l ON l.lead_id = a.lead_id
WHERE a.conversion_id IS NOT NULL AND a.match_method <> 'lead_id'
