SELECT
    c.conversion_id, c.lead_id, c.row_no,
    c.email_normalized AS conversion_email, l.email_normalized AS lead_email,
    (conversion_email = lead_email) IS TRUE AS email_agrees
FROM (SELECT *, row_number() OVER () AS row_no FROM {{stg_conversions}}) c
JOIN {{stg_leads}} l USING (lead_id)
