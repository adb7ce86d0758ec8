SELECT
    conversion_id,
    was.matched_lead_id AS old_lead_id, was.match_method AS old_method,
    now.matched_lead_id AS new_lead_id, now.match_method AS new_method,
    CASE WHEN old_lead_id IS NULL THEN 'gained' WHEN new_lead_id IS NULL THEN 'lost' ELSE 'moved' END
        AS change
FROM {{conversion_attribution}} was
JOIN (WITH leads AS {{all_lead_records}} FROM {{conversion_attribution}}) now USING (conversion_id)
WHERE was.matched_lead_id IS DISTINCT FROM now.matched_lead_id
