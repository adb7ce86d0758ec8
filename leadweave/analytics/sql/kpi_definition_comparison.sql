SELECT
    lead_month, vertical, source,
    count() AS lead_count,
    avg((conversion_count > 0)::INT) AS standard_rate,
    avg((conversion_count + pending_contract_count > 0)::INT) AS with_pending_rate,
    avg((active_contract_count > 0)::INT) AS active_only_rate,
    avg(conversion_count) AS contracts_per_lead
FROM {{leads_in_cohorts}}
GROUP BY ALL
