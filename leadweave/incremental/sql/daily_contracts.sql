SELECT DISTINCT ON (load_date, conversion_id)
    load_date, conversion_id, lead_id, email_normalized, premium, signed_date, status
FROM {{load_days}}
JOIN (FROM {{conversions_deduplicated}} UNION ALL BY NAME FROM {{stg_conversion_feed}})
    ON ifnull(ingested_at::DATE, DATE '0001-01-01') <= load_date
WHERE conversion_id IS NOT NULL
ORDER BY load_date, conversion_id, ingested_at DESC NULLS LAST, record_id DESC
