WITH touches AS (
    SELECT
        ifnull(l.source, 'unknown') AS source,
        row_number() OVER (PARTITION BY c.conversion_id ORDER BY l.created_date, l.lead_id) AS touch_no,
        count() OVER (PARTITION BY c.conversion_id) AS touch_count
    FROM {{conversions_deduplicated}} c
    JOIN {{leads_canonical}} l USING (email_normalized)
    WHERE c.conversion_id IS NOT NULL AND c.status IN ('active', 'cancelled')
        AND l.lead_id IS NOT NULL AND l.created_date <= c.signed_date
)
SELECT
    source,
    count() FILTER (touch_no = 1) AS first_touch,
    count() FILTER (touch_no = touch_count) AS last_touch,
    sum(1 / touch_count) AS linear_credit
FROM touches
GROUP BY source
