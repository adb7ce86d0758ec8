WITH measures AS (
    SELECT 'mart_lead_conversion' AS mart, ifnull(list(COLUMNS('_count$|_premium$')::DOUBLE), [])
    FROM {{mart_lead_conversion}}
    UNION ALL BY NAME
    SELECT 'mart_customer' AS mart, ifnull(list(COLUMNS('_count$|_premium$')::DOUBLE), [])
    FROM {{mart_customer}}
    UNION ALL BY NAME
    SELECT 'mart_monthly_conversion_kpi' AS mart, ifnull(list(COLUMNS('_count$|_rate$')::DOUBLE), [])
    FROM {{mart_monthly_conversion_kpi}}
)
SELECT
    mart, column_name, list_min(figures) AS minimum, list_max(figures) AS maximum,
    len([x FOR x IN figures IF x < 0 OR (x > 1 AND column_name = 'conversion_rate')]) AS violations,
    len(figures) - list_count(figures) AS null_count
FROM measures
UNPIVOT (figures FOR column_name IN (COLUMNS(* EXCLUDE (mart))))
