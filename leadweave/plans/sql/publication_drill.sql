WITH failed AS (FROM {{quality_report}} WHERE NOT passed), totals AS {{control_totals}}, runs AS (
    SELECT
        run_no, policy,
        (SELECT count() FROM failed WHERE policy = 'strict' OR severity = 'critical') AS failed_critical,
        (SELECT count() FROM failed WHERE policy <> 'strict' AND severity = 'warning') AS failed_warnings
    FROM (VALUES (1, 'strict'), (2, 'standard'), (3, 'strict')) planned (run_no, policy)
), seen AS (
    SELECT
        *, failed_critical = 0 AS published,
        max(run_no) FILTER (failed_critical = 0) OVER (ORDER BY run_no) AS visible_run
    FROM runs
)
SELECT
    *,
    (SELECT row_count FROM totals WHERE model = 'mart_lead_conversion' AND visible_run > 0)
        AS visible_leads,
    (SELECT row_count FROM totals WHERE model = 'mart_monthly_conversion_kpi' AND visible_run > 0)
        AS visible_cohorts,
    (SELECT row_count FROM totals WHERE model = 'mart_customer' AND visible_run > 0)
        AS visible_customers
FROM seen
