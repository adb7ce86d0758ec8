WITH leads AS {{all_lead_records}}, conversions AS {{latest_conversion_records}}
SELECT * FROM {{mart_monthly_conversion_kpi}}
