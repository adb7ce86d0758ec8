SELECT
    ifnull(now.lead_month, was.lead_month) AS lead_month,
    ifnull(now.vertical, was.vertical) AS vertical,
    ifnull(now.source, was.source) AS source,
    ifnull(now.lead_count, 0) AS lead_count,
    ifnull(now.converted_lead_count, 0) AS converted_lead_count,
    ifnull(now.conversion_count, 0) AS conversion_count,
    now.conversion_rate,
    was.lead_count AS old_lead_count,
    was.conversion_rate AS old_conversion_rate,
    CASE
        WHEN was.lead_count IS NULL THEN 'added'
        WHEN now.lead_count IS NULL THEN 'removed'
        WHEN (was.lead_count, was.converted_lead_count, was.conversion_count)
            = (now.lead_count, now.converted_lead_count, now.conversion_count) THEN 'same'
        ELSE 'changed'
    END AS change
FROM {{mart_monthly_conversion_kpi}} was
FULL JOIN {{current_monthly_kpi}} now
    ON was.lead_month IS NOT DISTINCT FROM now.lead_month
    AND was.vertical = now.vertical AND was.source = now.source
