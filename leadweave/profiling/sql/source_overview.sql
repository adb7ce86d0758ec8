SELECT
    'leads' AS table_name,
    count() AS row_count,
    6::BIGINT AS column_count,
    'lead_id,email,vertical,source,created_at,region' AS column_names,
    count() - count(DISTINCT (lead_id, email_raw, vertical_raw, source_raw, created_at_raw, region_raw))
        AS duplicate_rows,
    count() - count(DISTINCT [lead_id]) AS duplicate_ids,
    count(DISTINCT email_raw) AS raw_emails,
    count(DISTINCT email_normalized) AS normalized_emails,
    count() - count(created_date) AS unparsed_dates,
    min(created_date) AS first_date,
    max(created_date) AS last_date
FROM {{stg_leads}}
UNION ALL
SELECT
    'conversions', count(), 6, 'conversion_id,lead_id,email,premium,signed_date,status',
    count() - count(DISTINCT (conversion_id, lead_id, email_raw, premium_raw, signed_date_raw, status_raw)),
    count() - count(DISTINCT [conversion_id]),
    count(DISTINCT email_raw), count(DISTINCT email_normalized),
    count() - count(signed_date), min(signed_date), max(signed_date)
FROM {{stg_conversions}}
