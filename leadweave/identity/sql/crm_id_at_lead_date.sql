SELECT
    l.lead_id,
    count(DISTINCT a.crm_id) AS holder_count,
    if(holder_count = 1, min(a.crm_id), NULL) AS crm_id
FROM {{leads_canonical}} l
LEFT JOIN {{crm_addresses}} a
    ON a.email_normalized = l.email_normalized
    AND ifnull(a.valid_from, '-infinity') <= l.created_date
    AND l.created_date < ifnull(a.valid_to, 'infinity')
GROUP BY l.lead_id
