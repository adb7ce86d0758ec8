WITH multiplied AS (FROM conversions WHERE conversion_id IN (SELECT conversion_id FROM {{join_fanout}}))
SELECT conversion_id, 'conversion' AS side, * EXCLUDE (conversion_id) FROM multiplied
UNION ALL BY NAME
SELECT 'lead' AS side, *
FROM (SELECT DISTINCT conversion_id, lead_id FROM multiplied) JOIN leads USING (lead_id)
