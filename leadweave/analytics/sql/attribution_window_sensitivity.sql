WITH policies (policy, max_days) AS (
    VALUES ('direct_only', -1), ('days_30', 30), ('days_60', 60), ('days_90', 90), ('unlimited', 1e9)
), decided AS (
    SELECT policy, a.status, a.matched_lead_id, if(
        a.match_method = 'email_temporal' AND a.days_to_conversion > max_days, 'unmatched', a.match_method
    ) AS method
    FROM policies LEFT JOIN {{conversion_attribution}} a ON true
)
SELECT
    policy,
    count() FILTER (method = 'lead_id') AS direct_count,
    count() FILTER (method = 'email_temporal') AS fallback_count,
    count() FILTER (method = 'unmatched') AS unmatched_count,
    count(DISTINCT matched_lead_id) FILTER (method <> 'unmatched' AND status IN ('active', 'cancelled'))
        AS converted_lead_count,
    converted_lead_count / (SELECT nullif(count(), 0) FROM {{leads_canonical}}) AS conversion_rate
FROM decided
GROUP BY policy
