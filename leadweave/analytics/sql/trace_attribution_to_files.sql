WITH leads AS {{exported_leads}}, conversions AS {{exported_conversions}}, lead_places AS (
    SELECT DISTINCT ON (lead_id) lead_id, file_name, line_no, count() OVER (PARTITION BY lead_id) AS lines
    FROM leads
    ORDER BY lead_id, file_name, line_no
)
SELECT DISTINCT ON (a.conversion_id)
    a.conversion_id, a.matched_lead_id, a.match_method,
    c.file_name AS conversion_file, c.line_no AS conversion_line,
    a.source_record_count AS conversion_line_count,
    l.file_name AS lead_file, l.line_no AS lead_line, ifnull(l.lines, 0) AS lead_line_count
FROM {{conversion_attribution}} a
JOIN conversions c
    ON c.conversion_id = a.conversion_id
    AND (c.lead_id, c.email, c.premium, c.signed_date, c.status)
        IS NOT DISTINCT FROM (a.lead_id, a.email_raw, a.premium_raw, a.signed_date_raw, a.status_raw)
LEFT JOIN lead_places l ON l.lead_id = a.matched_lead_id
ORDER BY a.conversion_id, c.file_name, c.line_no
