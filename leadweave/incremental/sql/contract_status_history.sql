WITH starts AS (
    SELECT conversion_id, status, ingested_at, record_id
    FROM (FROM {{conversions_deduplicated}} UNION ALL BY NAME FROM {{stg_conversion_feed}})
    WHERE conversion_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY conversion_id ORDER BY ingested_at NULLS FIRST, record_id)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
)
SELECT
    conversion_id,
    (row_number() OVER in_order)::INT AS version,
    status,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to,
    lead(conversion_id) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY conversion_id ORDER BY ingested_at NULLS FIRST, record_id)
