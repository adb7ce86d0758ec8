SELECT
    match_method, match_quality,
    match_method || '/' || match_quality IN ('lead_id/high', 'email_temporal/medium', 'unmatched/none')
        AS allowed,
    count() AS row_count,
    count(matched_lead_id) AS with_lead,
    count() FILTER (matched_lead_id = lead_id) AS with_claimed_lead,
    count(days_to_conversion) AS with_days
FROM {{conversion_attribution}}
GROUP BY match_method, match_quality
