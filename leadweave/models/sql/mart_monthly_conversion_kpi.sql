SELECT *, round(converted_lead_count / lead_count * 10000) / 10000 AS conversion_rate
FROM (
    SELECT
        lead_month, vertical, source,
        count() AS lead_count,
        sum(has_conversion::INT)::BIGINT AS converted_lead_count,
        sum(conversion_count)::BIGINT AS conversion_count
    FROM {{leads_in_cohorts}}
    GROUP BY ALL
)
