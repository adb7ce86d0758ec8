WITH addresses AS {{address_clusters}}
SELECT
    *,
    count() OVER (PARTITION BY cluster_id) AS account_count,
    (SELECT count() FROM addresses e WHERE e.cluster_id = a.cluster_id) AS email_count
FROM {{account_clusters}} a
