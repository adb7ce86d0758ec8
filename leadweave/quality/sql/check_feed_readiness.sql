WITH landed AS (
    SELECT 'lead_feed' AS feed, source_system, ingested_at::DATE AS load_date, record_id FROM lead_feed
    UNION ALL SELECT 'conversion_feed', source_system, ingested_at::DATE, record_id FROM conversion_feed
), expected AS (
    SELECT 'lead_feed' AS feed, source_system, owner_team FROM source_systems WHERE expects_leads
    UNION ALL
    SELECT 'conversion_feed', source_system, owner_team FROM source_systems WHERE expects_conversions
), due AS (
    SELECT *, unnest((SELECT generate_series(min(load_date), max(load_date), INTERVAL 1 DAY) FROM landed))::DATE
        AS load_date
    FROM expected
)
SELECT
    load_date, feed, source_system, owner_team,
    count(record_id) AS row_count,
    count(record_id) > 0 AS arrived,
    min(count(record_id)) OVER (PARTITION BY load_date) > 0 AS day_ready
FROM due
LEFT JOIN landed USING (load_date, feed, source_system)
GROUP BY load_date, feed, source_system, owner_team
