SELECT 'leads' AS table_name, email, created_at AS date_raw FROM leads WHERE lead_id IS NULL
UNION ALL
SELECT 'conversions', email, signed_date FROM conversions WHERE conversion_id IS NULL
