SELECT * FROM leads
UNION ALL
SELECT lead_id, email, vertical, source, created_at, region FROM lead_feed
