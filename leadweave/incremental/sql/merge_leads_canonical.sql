SELECT *, CASE
    WHEN NOT EXISTS (FROM leads h WHERE h.lead_id IS NOT DISTINCT FROM m.lead_id) THEN 'inserted'
    WHEN EXISTS (FROM lead_feed f WHERE f.lead_id IS NOT DISTINCT FROM m.lead_id) THEN 'updated'
    ELSE 'kept'
END AS change
FROM (WITH leads AS {{all_lead_records}} FROM {{leads_canonical}}) m
