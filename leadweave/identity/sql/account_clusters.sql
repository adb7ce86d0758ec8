WITH RECURSIVE hubs AS (
    SELECT DISTINCT crm_id, min(crm_id) OVER (PARTITION BY email_normalized) AS hub FROM {{crm_addresses}}
), links (here, there) AS (
    SELECT crm_id, hub FROM hubs UNION SELECT hub, crm_id FROM hubs
), reached (crm_id, origin) AS (
    SELECT crm_id, crm_id FROM crm_emails
    UNION
    SELECT there, origin FROM reached JOIN links ON here = crm_id WHERE origin < there
)
SELECT crm_id, min(origin) AS cluster_id FROM reached GROUP BY crm_id
