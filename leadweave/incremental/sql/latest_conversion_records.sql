-- An id's last feed record, or its historical records if the feed has none.
SELECT * FROM conversions ANTI JOIN conversion_feed USING (conversion_id)
UNION ALL
SELECT conversion_id, lead_id, email, premium, signed_date, status
FROM conversion_feed
WHERE conversion_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY ingested_at DESC, record_id DESC) = 1
