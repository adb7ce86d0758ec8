WITH aged AS (
    SELECT lead_month, datediff('month', lead_month, first_conversion_date) AS age
    FROM {{leads_in_cohorts}}
    WHERE lead_month IS NOT NULL
), ages AS (
    SELECT lead_month, unnest(generate_series(0, ifnull(max(age), 0)))::INT AS age_months
    FROM aged
    GROUP BY lead_month
)
SELECT
    lead_month, age_months,
    count() AS lead_count,
    count() FILTER (age = age_months) AS newly_converted,
    count() FILTER (age <= age_months) AS converted_so_far,
    converted_so_far / lead_count AS rate_so_far
FROM ages JOIN aged USING (lead_month)
GROUP BY lead_month, age_months
