-- Staging keeps only the ids, so each record is staged under its record id and then fetched back.
WITH conversions AS (SELECT * REPLACE (record_id AS conversion_id) FROM conversion_feed)
SELECT f.record_id, f.conversion_id, s.* EXCLUDE (conversion_id), f.source_system, f.ingested_at
FROM conversion_feed f JOIN {{stg_conversions}} s ON s.conversion_id = f.record_id
