SELECT
    ifnull(l.vertical, 'unknown') AS vertical,
    a.match_method,
    count() AS conversion_count,
    avg(days_to_conversion) AS mean_days,
    quantile_cont(days_to_conversion, 0.5) AS median_days,
    quantile_cont(days_to_conversion, 0.9) AS p90_days,
    max(days_to_conversion) AS max_days
FROM {{conversion_attribution}} a
JOIN {{leads_canonical}} l ON l.lead_id = a.matched_lead_id
WHERE a.status IN ('active', 'cancelled')
GROUP BY ALL
