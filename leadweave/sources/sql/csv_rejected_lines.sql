SELECT file_name, line_no, line_text, reason FROM {{checked_export_lines}} WHERE reason IS NOT NULL
