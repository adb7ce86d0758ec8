SELECT
    regexp_replace(premium_raw, '[0-9]+', '9', 'g') AS shape,
    count() AS row_count, count(premium) AS parsed_count, min(premium_raw) AS example
FROM {{stg_conversions}}
GROUP BY ALL
