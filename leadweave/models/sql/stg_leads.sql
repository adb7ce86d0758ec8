WITH trimmed AS (
    SELECT
        *,
        regexp_replace(COLUMNS(['email', 'vertical', 'source', 'region']), '^\p{Zs}+|\p{Zs}+$', '', 'g')
            AS "\0_trimmed",
        regexp_extract(
            created_at,
            '^[\s\v]*(\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})[\s\v]*$',
            1
        ) AS day_text
    FROM leads
)
SELECT
    lead_id,
    email AS email_raw, lower(email_trimmed) AS email_normalized,
    vertical AS vertical_raw, lower(vertical_trimmed) AS vertical,
    source AS source_raw, lower(source_trimmed) AS source,
    created_at AS created_at_raw,
    if(day_text LIKE '%0000%', NULL, try_strptime(day_text, ['%Y-%m-%d', '%d.%m.%Y', '%m/%d/%Y']))::DATE
        AS created_date,
    region AS region_raw, region_trimmed AS region
FROM trimmed
