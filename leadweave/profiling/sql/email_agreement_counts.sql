SELECT email_agrees, count() AS pair_count FROM {{lead_id_pairs}} GROUP BY ALL
