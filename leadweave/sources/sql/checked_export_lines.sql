SELECT *, CASE
    WHEN len(fields) <> 6 THEN 'field_count'
    WHEN len(list_filter(
        fields[1:if(starts_with(file_name, 'leads_'), 1, 2)],
        lambda id: id IS NOT NULL
            AND NOT (regexp_full_match(id, '[+-]?[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL)
    )) > 0 THEN 'bad_id'
END AS reason
FROM {{export_fields}}
WHERE starts_with(file_name, 'leads_') OR starts_with(file_name, 'conversions_')
