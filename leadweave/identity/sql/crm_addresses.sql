FROM (
    SELECT *, lower(regexp_replace(email, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS email_normalized
    FROM crm_emails
)
WHERE email_normalized <> ''
