SELECT
    file_name, line_no, try_cast(fields[1] AS BIGINT) AS lead_id, fields[2] AS email,
    fields[3] AS vertical, fields[4] AS source, fields[5] AS created_at, fields[6] AS region
FROM {{checked_export_lines}}
WHERE reason IS NULL AND starts_with(file_name, 'leads_')
