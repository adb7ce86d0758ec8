-- Every day on which either feed may have landed, the day before the first, and one long before.
SELECT unnest(generate_series(min(day) - 1, max(day), INTERVAL 1 DAY))::DATE AS load_date
FROM (SELECT ingested_at::DATE AS day FROM lead_feed UNION SELECT ingested_at::DATE FROM conversion_feed)
UNION ALL
SELECT DATE '0001-01-01'
