-- Staging keeps only the id, so each record is staged under its record id and then fetched back.
WITH leads AS (SELECT * REPLACE (record_id AS lead_id) FROM lead_feed)
SELECT f.record_id, f.lead_id, s.* EXCLUDE (lead_id), f.source_system, f.ingested_at
FROM lead_feed f JOIN {{stg_leads}} s ON s.lead_id = f.record_id
