SELECT conversion_id, lead_id, conversion_email, lead_email FROM {{lead_id_pairs}} WHERE NOT email_agrees
