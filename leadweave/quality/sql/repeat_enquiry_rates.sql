WITH marked AS (
    SELECT *, (created_date - lag(created_date) OVER in_order <= 14) IS NOT TRUE AS opens, CASE
        WHEN (customer_id LIKE '%@%') IS NOT TRUE THEN 'missing'
        WHEN count() OVER (PARTITION BY customer_id) > 20 THEN 'shared'
        ELSE 'personal'
    END AS address_kind
    FROM {{leads_in_cohorts}}
    WINDOW in_order AS (PARTITION BY customer_id, vertical ORDER BY created_date, lead_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id, vertical ORDER BY created_date) AS enquiry
    FROM marked
    WHERE address_kind = 'personal' AND created_date IS NOT NULL
), units AS (
    SELECT
        min(lead_month) AS enquiry_month, vertical, address_kind, count() AS size,
        sum(has_conversion::INT) AS converted, max(has_conversion::INT) AS enquiry_converted
    FROM numbered
    GROUP BY customer_id, vertical, address_kind, enquiry
    UNION ALL
    SELECT lead_month, vertical, address_kind, 1, has_conversion::INT, NULL
    FROM marked
    WHERE address_kind <> 'personal' OR created_date IS NULL
)
SELECT
    enquiry_month, vertical, address_kind,
    sum(size)::BIGINT AS lead_count,
    nullif(count(enquiry_converted), 0) AS enquiry_count,
    sum(converted) / sum(size) AS rate_per_lead,
    avg(enquiry_converted) AS rate_per_enquiry
FROM units
GROUP BY ALL
