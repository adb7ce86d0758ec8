WITH keys AS (
    SELECT 'stg_leads' AS model, count() AS n FROM leads GROUP BY lead_id
    UNION ALL SELECT 'stg_conversions', count() FROM conversions GROUP BY conversion_id
    UNION ALL SELECT 'leads_canonical', count() FROM {{leads_canonical}} GROUP BY lead_id
    UNION ALL SELECT 'conversions_deduplicated', count() FROM {{conversions_deduplicated}} GROUP BY conversion_id
    UNION ALL SELECT 'conversion_attribution', count() FROM {{conversion_attribution}} GROUP BY conversion_id
    UNION ALL SELECT 'mart_lead_conversion', count() FROM {{mart_lead_conversion}} GROUP BY lead_id
    UNION ALL SELECT 'mart_customer', count() FROM {{mart_customer}} GROUP BY customer_id
    UNION ALL SELECT 'mart_monthly_conversion_kpi', count() FROM {{mart_monthly_conversion_kpi}}
        GROUP BY lead_month, vertical, source
)
SELECT
    model,
    ifnull(sum(n), 0)::BIGINT AS row_count,
    count(n) AS key_count,
    count() FILTER (n > 1) AS repeated_keys,
    ifnull(max(n), 0) AS largest_group,
    repeated_keys = 0 AS is_unique
FROM (SELECT model FROM {{control_totals}})
LEFT JOIN keys USING (model)
GROUP BY model
