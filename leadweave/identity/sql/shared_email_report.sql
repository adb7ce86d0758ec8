-- The most holders are found on a day on which some period starts.
WITH held AS (SELECT *, ifnull(valid_from, '-infinity') AS since FROM {{crm_addresses}}), peaks AS (
    SELECT d.email_normalized, count(DISTINCT h.crm_id) AS holders
    FROM (SELECT DISTINCT email_normalized, since FROM held) d
    JOIN held h
        ON h.email_normalized = d.email_normalized
        AND h.since <= d.since AND d.since < ifnull(h.valid_to, 'infinity')
    GROUP BY d.email_normalized, d.since
), counted AS (
    SELECT
        email_normalized,
        count(DISTINCT crm_id) AS account_count,
        (SELECT ifnull(max(holders), 0) FROM peaks p WHERE p.email_normalized = h.email_normalized)
            AS peak_accounts
    FROM held h
    GROUP BY email_normalized
)
SELECT
    *,
    if(peak_accounts > 1, 'shared', 'reused') AS kind,
    (SELECT count() FROM {{leads_canonical}} l WHERE l.email_normalized = c.email_normalized) AS lead_count
FROM counted c
WHERE account_count > 1
