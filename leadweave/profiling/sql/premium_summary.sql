SELECT
    count(premium) AS value_count, avg(premium) AS mean, stddev_samp(premium) AS std_dev,
    min(premium) AS minimum, quantile_cont(premium, 0.25) AS q25, quantile_cont(premium, 0.5) AS q50,
    quantile_cont(premium, 0.75) AS q75, max(premium) AS maximum
FROM {{stg_conversions}}
