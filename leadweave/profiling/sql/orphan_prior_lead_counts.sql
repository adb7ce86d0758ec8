WITH l AS {{stg_leads}}
SELECT conversion_id, email_normalized, signed_date, (
    SELECT count() FROM l
    WHERE l.email_normalized = o.email_normalized AND l.created_date <= o.signed_date
) AS prior_lead_count
FROM {{orphans}} o
