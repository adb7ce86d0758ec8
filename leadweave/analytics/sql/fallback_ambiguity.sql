SELECT
    a.conversion_id,
    a.matched_lead_id,
    count() AS candidate_count,
    count() FILTER (a.signed_date - l.created_date = a.days_to_conversion) AS tied_count,
    count(DISTINCT l.source) AS source_count,
    max({'day': l.created_date, 'id': l.lead_id}, 2)[2].id AS runner_up_lead_id
FROM {{conversion_attribution}} a
JOIN {{leads_canonical}} l ON l.email_normalized = a.email_normalized AND l.created_date <= a.signed_date
WHERE a.match_method = 'email_temporal' AND l.lead_id IS NOT NULL
GROUP BY ALL
