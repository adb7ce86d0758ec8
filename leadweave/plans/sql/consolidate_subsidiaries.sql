-- Staging passes ids through untouched, so each carries its subsidiary through it.
WITH owned_leads AS (
    SELECT * REPLACE ({'subsidiary': 'head_office', 'id': lead_id} AS lead_id) FROM main.leads
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no)
        REPLACE ({'subsidiary': regexp_extract(file_name, '_([^_.]*)', 1), 'id': lead_id} AS lead_id)
    FROM {{exported_leads}}
), owned_conversions AS (
    SELECT * REPLACE ({'subsidiary': 'head_office', 'id': conversion_id} AS conversion_id) FROM main.conversions
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no)
        REPLACE ({'subsidiary': regexp_extract(file_name, '_([^_.]*)', 1), 'id': conversion_id} AS conversion_id)
    FROM {{exported_conversions}}
), canonical AS (
    WITH leads AS (FROM owned_leads) SELECT unnest(lead_id), * EXCLUDE (lead_id) FROM {{leads_canonical}}
), contracts AS (
    WITH conversions AS (FROM owned_conversions) SELECT unnest(conversion_id), * FROM {{conversions_deduplicated}}
), winners AS (
    SELECT DISTINCT ON (c.subsidiary, c.id) c.subsidiary, l.id
    FROM contracts c JOIN canonical l USING (subsidiary, email_normalized)
    WHERE c.id IS NOT NULL AND l.created_date <= c.signed_date AND c.status IN ('active', 'cancelled')
    ORDER BY c.subsidiary, c.id, (l.id = c.lead_id) IS TRUE DESC, l.created_date DESC, l.id DESC NULLS LAST
), counted AS (
    SELECT
        subsidiary, date_trunc('month', created_date)::DATE AS lead_month,
        ifnull(vertical, 'unknown') AS vertical, ifnull(source, 'unknown') AS source, won
    FROM canonical LEFT JOIN (SELECT *, count() AS won FROM winners GROUP BY ALL) USING (subsidiary, id)
)
SELECT
    subsidiary, lead_month, vertical, source,
    count() AS lead_count,
    count(won) AS converted_lead_count,
    ifnull(sum(won), 0)::BIGINT AS conversion_count,
    round(count(won) / count() * 10000) / 10000 AS conversion_rate
FROM counted
GROUP BY ROLLUP (subsidiary), lead_month, vertical, source
