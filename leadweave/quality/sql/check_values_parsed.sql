FROM (
    SELECT 'leads' AS table_name, 'created_at' AS column_name, lead_id AS row_id, created_at_raw AS raw_value
    FROM {{stg_leads}} WHERE created_date IS NULL
    UNION ALL
    SELECT 'conversions', 'signed_date', conversion_id, signed_date_raw
    FROM {{stg_conversions}} WHERE signed_date IS NULL
    UNION ALL
    SELECT 'conversions', 'premium', conversion_id, premium_raw
    FROM {{stg_conversions}} WHERE premium IS NULL
)
WHERE raw_value IS NOT NULL
