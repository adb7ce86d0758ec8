WITH trimmed AS (
    SELECT
        *,
        regexp_replace(COLUMNS(['email', 'premium', 'status']), '^\p{Zs}+|\p{Zs}+$', '', 'g')
            AS "\0_trimmed",
        regexp_extract(
            signed_date,
            '^[\s\v]*(\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})[\s\v]*$',
            1
        ) AS day_text
    FROM conversions
), amounts AS (
    SELECT *, try_cast(regexp_extract(
        replace(premium_trimmed, ',', '.'),
        '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$',
        1
    ) AS DOUBLE) AS amount
    FROM trimmed
)
SELECT
    conversion_id, lead_id,
    email AS email_raw, lower(email_trimmed) AS email_normalized,
    premium AS premium_raw, if(isfinite(amount), amount, NULL) AS premium,
    signed_date AS signed_date_raw,
    if(day_text LIKE '%0000%', NULL, try_strptime(day_text, ['%Y-%m-%d', '%d.%m.%Y', '%m/%d/%Y']))::DATE
        AS signed_date,
    status AS status_raw, lower(status_trimmed) AS status
FROM amounts
