SELECT conversion_id, status_raw, status
FROM {{stg_conversions}}
WHERE status NOT IN ('active', 'cancelled', 'pending')
