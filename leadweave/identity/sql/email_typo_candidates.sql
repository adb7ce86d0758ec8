-- One address equals the other with a character cut out, or both are equal with the same one cut.
WITH known AS (
    SELECT email_normalized AS lead_email, count() AS lead_rows
    FROM {{stg_leads}} WHERE contains(email_normalized, '@') GROUP BY ALL
), strangers AS (
    SELECT email_normalized AS conversion_email, count() AS conversion_rows
    FROM {{stg_conversions}}
    WHERE contains(email_normalized, '@') AND email_normalized NOT IN (SELECT lead_email FROM known)
    GROUP BY ALL
), known_cuts AS (
    SELECT *, left(lead_email, place - 1) || substr(lead_email, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(lead_email))) AS place FROM known)
), stranger_cuts AS (
    SELECT *, left(conversion_email, place - 1) || substr(conversion_email, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(conversion_email))) AS place FROM strangers)
)
SELECT conversion_email, lead_email, conversion_rows, lead_rows
FROM stranger_cuts JOIN known_cuts USING (place, rest)
UNION
SELECT conversion_email, lead_email, conversion_rows, lead_rows
FROM stranger_cuts JOIN known ON rest = lead_email
UNION
SELECT conversion_email, lead_email, conversion_rows, lead_rows
FROM strangers JOIN known_cuts ON rest = conversion_email
