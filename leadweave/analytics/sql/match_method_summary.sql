SELECT
    signed_month, match_method, count() AS row_count,
    count() / sum(count()) OVER (PARTITION BY signed_month) AS month_share,
    avg(days_to_conversion) AS mean_days
FROM (SELECT *, date_trunc('month', signed_date)::DATE AS signed_month FROM {{conversion_attribution}})
GROUP BY signed_month, match_method
