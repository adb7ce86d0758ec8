WITH clusters AS {{address_clusters}},
candidates AS (FROM {{leads_canonical}} JOIN clusters USING (email_normalized) WHERE lead_id IS NOT NULL)
SELECT DISTINCT ON (a.conversion_id)
    a.conversion_id,
    k.cluster_id,
    l.lead_id AS matched_lead_id,
    CASE
        WHEN l.lead_id = a.lead_id THEN 'identity_lead_id'
        WHEN l.lead_id IS NOT NULL THEN 'identity_temporal'
        ELSE 'unmatched'
    END AS match_method,
    a.signed_date - l.created_date AS days_to_conversion
FROM {{conversion_attribution}} a
LEFT JOIN clusters k USING (email_normalized)
LEFT JOIN candidates l ON l.cluster_id = k.cluster_id AND l.created_date <= a.signed_date
WHERE a.match_method = 'unmatched' AND a.conversion_id IS NOT NULL
ORDER BY a.conversion_id, (l.lead_id = a.lead_id) IS TRUE DESC, l.created_date DESC, l.lead_id DESC
