-- The mart is rebuilt for every day, and unbroken runs of equal rows are then merged.
WITH days AS (
    SELECT *, row_number() OVER in_order AS day_no, lead(load_date) OVER in_order AS next_date
    FROM {{load_days}}
    WINDOW in_order AS (ORDER BY load_date)
), daily_leads AS (
    SELECT
        load_date, lead_id,
        if(min(email_normalized) = max(email_normalized), min(email_normalized), NULL) AS email_normalized,
        if(min(created_date) = max(created_date), min(created_date), NULL) AS created_date,
        if(min(vertical) = max(vertical), min(vertical), 'unknown') AS vertical,
        if(min(source) = max(source), min(source), 'unknown') AS source
    FROM days
    JOIN (FROM {{stg_leads}} UNION ALL BY NAME FROM {{stg_lead_feed}})
        ON ifnull(ingested_at::DATE, DATE '0001-01-01') <= load_date
    GROUP BY load_date, lead_id
), last_leads AS (
    SELECT load_date, email_normalized, created_date, max(lead_id) AS lead_id FROM daily_leads GROUP BY ALL
), credits AS (
    SELECT c.load_date, ifnull(named.lead_id, latest.lead_id) AS lead_id, count() AS conversions
    FROM {{daily_contracts}} c
    ASOF JOIN last_leads latest ON latest.load_date = c.load_date
        AND latest.email_normalized = c.email_normalized AND c.signed_date >= latest.created_date
    LEFT JOIN daily_leads named ON named.load_date = c.load_date AND named.lead_id = c.lead_id
        AND named.email_normalized = c.email_normalized AND named.created_date <= c.signed_date
    WHERE c.status IN ('active', 'cancelled')
    GROUP BY ALL
), marts AS (
    SELECT
        load_date, date_trunc('month', created_date)::DATE AS lead_month, vertical, source,
        count() AS lead_count,
        count(conversions) AS converted_lead_count,
        ifnull(sum(conversions), 0)::BIGINT AS conversion_count
    FROM daily_leads LEFT JOIN credits USING (load_date, lead_id)
    GROUP BY ALL
), runs AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY lead_month, vertical, source, lead_count, converted_lead_count, conversion_count
        ORDER BY day_no
    ) AS run
    FROM marts JOIN days USING (load_date)
)
SELECT
    lead_month, vertical, source,
    if(min(day_no) > 1, min(load_date), NULL) AS valid_from,
    last(next_date ORDER BY day_no) AS valid_to,
    lead_count, converted_lead_count, conversion_count,
    round(converted_lead_count / lead_count * 10000) / 10000 AS conversion_rate
FROM runs
GROUP BY lead_month, vertical, source, lead_count, converted_lead_count, conversion_count, run
