WITH customers AS (
    SELECT
        ifnull(vertical, 'unknown') AS vertical, ifnull(region, 'unknown') AS region, customer_id,
        sum(active_contract_count)::BIGINT AS contracts, sum(total_active_premium) AS premium
    FROM {{mart_lead_conversion}}
    WHERE customer_id IS NOT NULL AND active_contract_count > 0
    GROUP BY ALL
)
SELECT
    vertical, region,
    (row_number() OVER (PARTITION BY vertical, region ORDER BY round(premium, 6) DESC, customer_id))::INT
        AS position,
    customer_id, contracts AS active_contract_count, premium AS total_active_premium
FROM customers
QUALIFY position <= 10
