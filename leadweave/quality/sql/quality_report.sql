WITH grains AS {{check_unique_grains}}, unparsed AS {{check_values_parsed}}, counted AS (
    SELECT 'status_accepted' AS check_name, 'staging' AS layer, count() AS n FROM {{check_status_values}}
    UNION ALL SELECT 'dates_parsed', 'staging', count() FROM unparsed WHERE column_name <> 'premium'
    UNION ALL SELECT 'premiums_parsed', 'staging', count() FROM unparsed WHERE column_name = 'premium'
    UNION ALL SELECT 'ids_present', 'staging', count() FROM {{check_required_ids}}
    UNION ALL SELECT 'conversions_unique', 'intermediate', repeated_keys FROM grains
        WHERE model = 'conversions_deduplicated'
    UNION ALL SELECT 'leads_unique', 'intermediate', repeated_keys FROM grains
        WHERE model = 'leads_canonical'
    UNION ALL SELECT 'attribution_unique', 'intermediate', repeated_keys FROM grains
        WHERE model = 'conversion_attribution'
    UNION ALL SELECT 'match_consistent', 'intermediate', ifnull(sum(row_count), 0)
        FROM {{check_match_consistency}} WHERE NOT allowed
    UNION ALL SELECT 'grain_unique', 'mart', sum(repeated_keys) FROM grains
        WHERE model IN ('mart_lead_conversion', 'mart_monthly_conversion_kpi')
    UNION ALL SELECT 'counts_non_negative', 'mart', count()
        FROM (
            SELECT least(*COLUMNS('_count$')) AS lowest FROM {{mart_lead_conversion}}
            UNION ALL SELECT least(*COLUMNS('_count$')) FROM {{mart_monthly_conversion_kpi}}
            UNION ALL SELECT least(*COLUMNS('_count$')) FROM {{mart_customer}}
        )
        WHERE lowest < 0
    UNION ALL SELECT 'rate_in_range', 'mart', count() FROM {{mart_monthly_conversion_kpi}}
        WHERE conversion_rate NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'customers_unique', 'mart', count(customer_id)
        FROM (SELECT customer_id FROM {{mart_customer}} GROUP BY customer_id HAVING count() > 1)
)
SELECT
    check_name, layer, if(layer = 'staging', 'warning', 'critical') AS severity,
    n::BIGINT AS violations, n = 0 AS passed
FROM counted
