SELECT 'stg_leads' AS model, 'staging' AS layer, count() AS row_count,
    NULL::BIGINT AS conversion_count, NULL::DOUBLE AS total_active_premium FROM leads
UNION ALL SELECT 'stg_conversions', 'staging', count(), NULL, NULL FROM conversions
UNION ALL SELECT 'leads_canonical', 'intermediate', count(), NULL, NULL FROM {{leads_canonical}}
UNION ALL SELECT 'conversions_deduplicated', 'intermediate', count(), NULL, NULL
    FROM {{conversions_deduplicated}}
UNION ALL SELECT 'conversion_attribution', 'intermediate', count(), NULL, NULL
    FROM {{conversion_attribution}}
UNION ALL SELECT 'mart_lead_conversion', 'mart', count(), ifnull(sum(conversion_count), 0)::BIGINT,
    ifnull(sum(total_active_premium), 0) FROM {{mart_lead_conversion}}
UNION ALL SELECT 'mart_monthly_conversion_kpi', 'mart', count(), ifnull(sum(conversion_count), 0)::BIGINT,
    NULL FROM {{mart_monthly_conversion_kpi}}
UNION ALL SELECT 'mart_customer', 'mart', count(), ifnull(sum(conversion_count), 0)::BIGINT,
    ifnull(sum(total_active_premium), 0) FROM {{mart_customer}}
