SELECT
    grouping(lead_month) = 1 AS all_months,
    grouping(vertical) = 1 AS all_verticals,
    grouping(source) = 1 AS all_sources,
    lead_month, vertical, source,
    count() AS lead_count,
    count() FILTER (has_conversion) AS converted_lead_count,
    sum(conversion_count)::BIGINT AS conversion_count,
    count(DISTINCT customer_id) AS customer_count,
    converted_lead_count / lead_count AS conversion_rate
FROM {{leads_in_cohorts}}
GROUP BY CUBE (lead_month, vertical, source)
HAVING lead_count > 0
