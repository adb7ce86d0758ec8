SELECT conversion_id, premium_raw, premium, status_raw FROM {{stg_conversions}} WHERE premium < 0
