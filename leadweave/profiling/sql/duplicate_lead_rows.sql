SELECT *, count() OVER (PARTITION BY lead_id) AS record_count FROM leads QUALIFY record_count > 1
