SELECT
    table_name,
    CASE regexp_replace(day_text, '[0-9]', '9', 'g')
        WHEN '9999-99-99' THEN 'YYYY-MM-DD'
        WHEN '99.99.9999' THEN 'DD.MM.YYYY'
        WHEN '99/99/9999' THEN 'MM/DD/YYYY'
        ELSE 'OTHER'
    END AS date_format,
    count() AS row_count
FROM (
    SELECT 'leads' AS table_name, created_at AS day_text FROM leads
    UNION ALL SELECT 'conversions', signed_date FROM conversions
)
GROUP BY ALL
