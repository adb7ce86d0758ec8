WITH described AS (
    SELECT * REPLACE (round(premium * 100) / 100 AS premium), CASE
        WHEN email_normalized NOT LIKE '%@%' THEN 'missing'
        WHEN count() OVER (PARTITION BY email_normalized) > 20 THEN 'shared'
        ELSE 'personal'
    END AS address_kind
    FROM {{conversions_deduplicated}}
), marked AS (
    SELECT *, (signed_date - lag(signed_date) OVER in_order <= 30) IS NOT TRUE AS opens
    FROM described
    WHERE status IN ('active', 'cancelled') AND email_normalized IS NOT NULL AND premium > 0
    WINDOW in_order AS (PARTITION BY email_normalized, premium ORDER BY signed_date, conversion_id)
), runs AS (
    SELECT *, max(if(opens, signed_date, NULL)) OVER in_order AS first_signed_date
    FROM marked
    WINDOW in_order AS (PARTITION BY email_normalized, premium ORDER BY signed_date NULLS FIRST)
)
SELECT
    email_normalized, address_kind, premium, first_signed_date,
    count() AS conversion_count,
    min(conversion_id) AS first_conversion_id,
    max(conversion_id) AS last_conversion_id,
    max(signed_date) - min(signed_date) AS days_apart,
    if(address_kind = 'personal', greatest(count() FILTER (status = 'active') - 1, 0) * premium, NULL)
        AS surplus_active_premium
FROM runs
GROUP BY email_normalized, address_kind, premium, first_signed_date
HAVING conversion_count > 1
