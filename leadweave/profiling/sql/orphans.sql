SELECT * FROM {{stg_conversions}} c WHERE NOT EXISTS (FROM leads l WHERE l.lead_id = c.lead_id)
