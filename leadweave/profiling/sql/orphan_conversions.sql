SELECT
    conversion_id, lead_id, email_raw AS email, email_normalized, signed_date_raw AS signed_date,
    EXISTS (FROM {{stg_leads}} l WHERE l.email_normalized = o.email_normalized) AS email_exists_in_leads
FROM {{orphans}} o
