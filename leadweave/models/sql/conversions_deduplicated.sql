SELECT DISTINCT ON (conversion_id) *, source_record_count >= 2 AS was_duplicated
FROM (SELECT *, count() OVER (PARTITION BY conversion_id) AS source_record_count FROM {{stg_conversions}})
ORDER BY conversion_id, lead_id, email_raw, premium_raw, signed_date_raw, status_raw
