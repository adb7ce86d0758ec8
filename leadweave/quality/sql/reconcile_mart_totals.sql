WITH by_lead AS {{mart_lead_conversion}},
unmatched AS (FROM {{conversion_attribution}} WHERE match_method = 'unmatched')
FROM (
    SELECT
        customer_id,
        conversion_count AS customer_conversions,
        (SELECT ifnull(sum(l.conversion_count), 0)::BIGINT FROM by_lead l WHERE l.customer_id = c.customer_id)
            AS lead_conversions,
        (SELECT count() FROM unmatched WHERE email_normalized = customer_id AND status IN ('active', 'cancelled'))
            AS unmatched_conversions,
        (SELECT ifnull(sum(premium), 0) FROM unmatched WHERE email_normalized = customer_id AND status = 'active')
            AS unmatched_active_premium
    FROM {{mart_customer}} c
    WHERE customer_id IS NOT NULL
)
WHERE customer_conversions <> lead_conversions
