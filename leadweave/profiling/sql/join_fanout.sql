SELECT conversion_id, count() AS pair_count, count(DISTINCT row_no) AS conversion_rows
FROM {{lead_id_pairs}}
WHERE conversion_id IS NOT NULL
GROUP BY conversion_id
HAVING pair_count > 1
