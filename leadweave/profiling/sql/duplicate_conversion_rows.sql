SELECT *, count() OVER same_id AS record_count, count(DISTINCT c) OVER same_id AS version_count
FROM conversions c
WINDOW same_id AS (PARTITION BY conversion_id)
QUALIFY record_count > 1
