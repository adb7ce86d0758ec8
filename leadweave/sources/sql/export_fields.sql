SELECT *, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1),
    lambda field: nullif(
        if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field),
        ''
    )
) AS fields
FROM export_lines
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
