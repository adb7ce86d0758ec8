WITH months AS (
    SELECT
        date_trunc('month', a.signed_date)::DATE AS signed_month,
        a.matched_lead_id IS NOT NULL AS is_attributed,
        ifnull(l.vertical, 'unknown') AS vertical,
        ifnull(l.source, 'unknown') AS source,
        count() AS conversion_count,
        ifnull(sum(a.premium) FILTER (a.status = 'active'), 0) AS active_premium,
        ifnull(sum(a.premium) FILTER (a.status = 'active' AND a.premium < 0), 0) AS negative_premium
    FROM {{conversion_attribution}} a
    LEFT JOIN {{leads_canonical}} l ON l.lead_id = a.matched_lead_id
    WHERE a.status IN ('active', 'cancelled')
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(e.active_premium) FROM months e
    WHERE e.is_attributed = m.is_attributed AND e.vertical = m.vertical AND e.source = m.source
        AND e.signed_month <= m.signed_month
) AS running_active_premium
FROM months m
