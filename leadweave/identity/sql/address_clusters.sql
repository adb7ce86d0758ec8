SELECT DISTINCT email_normalized, cluster_id FROM {{crm_addresses}} JOIN {{account_clusters}} USING (crm_id)
