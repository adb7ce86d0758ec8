WITH records AS (
    SELECT * FROM {{stg_leads}}
    UNION ALL BY NAME
    SELECT f.*, s.trust_rank FROM {{stg_lead_feed}} f LEFT JOIN source_systems s USING (source_system)
), claims AS (
    SELECT *, rank() OVER (PARTITION BY lead_id, attribute ORDER BY trust_rank NULLS LAST) AS standing
    FROM (SELECT * REPLACE (created_date::VARCHAR AS created_date) FROM records)
    UNPIVOT (value FOR attribute IN (email_normalized, vertical, source, created_date, region))
), decided AS (
    SELECT
        lead_id, attribute,
        count(DISTINCT value) > 1 AS disputed,
        if(count(DISTINCT value) FILTER (standing = 1) = 1, min(value) FILTER (standing = 1), NULL) AS winner
    FROM claims
    GROUP BY ALL
)
SELECT
    lead_id,
    min(winner) FILTER (attribute = 'email_normalized') AS email_normalized,
    min(winner) FILTER (attribute = 'vertical') AS vertical,
    min(winner) FILTER (attribute = 'source') AS source,
    (min(winner) FILTER (attribute = 'created_date'))::DATE AS created_date,
    min(winner) FILTER (attribute = 'region') AS region,
    (count() FILTER (disputed))::INT AS conflict_count,
    (count(winner) FILTER (disputed))::INT AS settled_count
FROM (SELECT DISTINCT lead_id FROM records WHERE lead_id IS NOT NULL)
LEFT JOIN decided USING (lead_id)
GROUP BY lead_id
