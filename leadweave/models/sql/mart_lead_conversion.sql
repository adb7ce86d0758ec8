SELECT
    l.lead_id, l.email_normalized AS customer_id, l.vertical, l.source, l.region, l.created_date,
    count(if(a.status IN ('active', 'cancelled'), 1, NULL)) AS conversion_count,
    count(if(a.status IN ('active', 'cancelled'), 1, NULL)) > 0 AS has_conversion,
    count(if(a.status = 'active', 1, NULL)) AS active_contract_count,
    count(if(a.status = 'pending', 1, NULL)) AS pending_contract_count,
    sum(if(a.status = 'active', ifnull(a.premium, 0), 0)) AS total_active_premium,
    min(if(a.status IN ('active', 'cancelled'), a.signed_date, NULL)) AS first_conversion_date,
    l.was_duplicated AS lead_was_duplicated,
    l.has_attribute_conflict AS lead_has_attribute_conflict
FROM {{leads_canonical}} l
LEFT JOIN {{conversion_attribution}} a ON a.matched_lead_id = l.lead_id
GROUP BY ALL
