SELECT
    date_trunc('month', created_date)::DATE AS lead_month,
    * REPLACE (ifnull(vertical, 'unknown') AS vertical, ifnull(source, 'unknown') AS source)
FROM {{mart_lead_conversion}}
