WITH landed AS (
    SELECT 'lead_feed' AS feed, source_system, ingested_at::DATE AS load_date, created_date AS day
    FROM {{stg_lead_feed}}
    UNION ALL
    SELECT 'conversion_feed', source_system, ingested_at::DATE, signed_date FROM {{stg_conversion_feed}}
)
SELECT
    feed, source_system,
    count() AS row_count,
    count(day) AS dated_count,
    count() FILTER (datediff('month', day, load_date) > 0) AS earlier_month_count,
    quantile_cont(load_date - day, 0.5) AS median_days,
    quantile_cont(load_date - day, 0.95) AS p95_days,
    max(load_date - day) AS max_days
FROM landed
GROUP BY ALL
