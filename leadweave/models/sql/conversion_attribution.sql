-- Every conversion meets all its candidates, and the named one is simply ranked first.
WITH winners AS (
    SELECT DISTINCT ON (c.conversion_id)
        c.*, l.lead_id AS matched_lead_id, c.signed_date - l.created_date AS days,
        CASE WHEN l.lead_id = c.lead_id THEN 1 WHEN l.lead_id IS NOT NULL THEN 2 ELSE 3 END AS tier
    FROM {{conversions_deduplicated}} c
    LEFT JOIN {{leads_canonical}} l
        ON l.email_normalized = if(c.conversion_id IS NULL, NULL, c.email_normalized)
        AND l.created_date <= c.signed_date
    ORDER BY c.conversion_id, tier = 1 DESC, days, l.lead_id DESC NULLS LAST
)
SELECT
    * EXCLUDE (days, tier),
    ['lead_id', 'email_temporal', 'unmatched'][tier] AS match_method,
    ['high', 'medium', 'none'][tier] AS match_quality,
    days AS days_to_conversion
FROM winners
