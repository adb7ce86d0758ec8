SELECT
    file_name, line_no,
    try_cast(fields[1] AS BIGINT) AS conversion_id, try_cast(fields[2] AS BIGINT) AS lead_id,
    fields[3] AS email, fields[4] AS premium, fields[5] AS signed_date, fields[6] AS status
FROM {{checked_export_lines}}
WHERE reason IS NULL AND starts_with(file_name, 'conversions_')
