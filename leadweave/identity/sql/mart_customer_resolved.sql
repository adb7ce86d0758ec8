SELECT
    min(m.customer_id) AS customer_id,
    cluster_id,
    count() AS email_count,
    sum(m.lead_count)::BIGINT AS lead_count,
    sum(m.conversion_count)::BIGINT AS conversion_count,
    sum(m.active_contract_count)::BIGINT AS active_contract_count,
    sum(m.pending_contract_count)::BIGINT AS pending_contract_count,
    if(sum(m.active_contract_count) = 0, 0, sum(m.total_active_premium) FILTER (m.has_active_contract))
        AS total_active_premium,
    min(m.first_lead_date) AS first_lead_date,
    max(m.latest_lead_date) AS latest_lead_date
FROM {{mart_customer}} m
LEFT JOIN {{address_clusters}} ON email_normalized = m.customer_id
WHERE m.customer_id IS NOT NULL
GROUP BY cluster_id, if(cluster_id IS NULL, m.customer_id, NULL)
