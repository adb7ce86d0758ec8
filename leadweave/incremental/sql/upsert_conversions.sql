SELECT DISTINCT ON (conversion_id)
    conversion_id, lead_id, email_normalized, premium, signed_date, status, record_id,
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN conversion_id IN (SELECT conversion_id FROM conversions) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM (
    FROM {{conversions_deduplicated}}
    UNION ALL BY NAME
    FROM {{stg_conversion_feed}} WHERE conversion_id IS NOT NULL
)
ORDER BY conversion_id, ingested_at DESC NULLS LAST, record_id DESC
