WITH records AS (
    SELECT email_normalized, true AS is_lead, created_date FROM {{leads_canonical}}
    UNION ALL BY NAME
    SELECT email_normalized, status, premium FROM {{conversions_deduplicated}}
)
SELECT
    email_normalized AS customer_id,
    count(is_lead) AS lead_count,
    count(if(status IN ('active', 'cancelled'), 1, NULL)) AS conversion_count,
    count(if(status = 'active', 1, NULL)) AS active_contract_count,
    count(if(status = 'pending', 1, NULL)) AS pending_contract_count,
    if(active_contract_count > 0, sum(if(status = 'active', premium, NULL)), 0) AS total_active_premium,
    active_contract_count > 0 AS has_active_contract,
    min(created_date) AS first_lead_date,
    max(created_date) AS latest_lead_date
FROM records
GROUP BY email_normalized, if(email_normalized IS NULL, is_lead, NULL)
