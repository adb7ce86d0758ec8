WITH books AS (
    SELECT load_date, conversion_id, ifnull(premium, 0) AS premium
    FROM {{daily_contracts}} WHERE status = 'active'
), compared AS (
    FROM (SELECT load_date + 1 AS load_date, conversion_id, premium AS was FROM books)
    FULL JOIN (SELECT load_date, conversion_id, premium AS now FROM books) USING (load_date, conversion_id)
)
SELECT
    load_date,
    count(was) AS opening_count, ifnull(sum(was), 0) AS opening_premium,
    count(now) FILTER (was IS NULL) AS gained_count, ifnull(sum(now) FILTER (was IS NULL), 0) AS gained_premium,
    count(was) FILTER (now IS NULL) AS lost_count, ifnull(sum(was) FILTER (now IS NULL), 0) AS lost_premium,
    count() FILTER (was <> now) AS repriced_count, ifnull(sum(now - was), 0) AS repriced_premium,
    count(now) AS closing_count, ifnull(sum(now), 0) AS closing_premium
FROM {{load_days}} LEFT JOIN compared USING (load_date)
WHERE load_date >= (SELECT min(ingested_at)::DATE FROM conversion_feed)
    AND load_date <= (SELECT max(ingested_at)::DATE FROM conversion_feed)
GROUP BY ALL
