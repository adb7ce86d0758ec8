WITH seen AS (
    SELECT
        lead_id,
        count() AS records,
        list_distinct(list(email_normalized)) AS emails,
        list_distinct(list(vertical)) AS verticals,
        list_distinct(list(source)) AS sources,
        list_distinct(list(created_date)) AS dates,
        list_distinct(list(region)) AS regions
    FROM {{stg_leads}}
    GROUP BY ALL
)
SELECT
    lead_id,
    if(len(emails) = 1, emails[1], NULL) AS email_normalized,
    if(len(verticals) = 1, verticals[1], NULL) AS vertical,
    if(len(sources) = 1, sources[1], NULL) AS source,
    if(len(dates) = 1, dates[1], NULL) AS created_date,
    if(len(regions) = 1, regions[1], NULL) AS region,
    records AS source_record_count,
    records > 1 AS was_duplicated,
    len(emails) > 1 AS has_email_conflict,
    len(verticals) > 1 AS has_vertical_conflict,
    len(sources) > 1 AS has_source_conflict,
    len(dates) > 1 AS has_created_date_conflict,
    len(regions) > 1 AS has_region_conflict,
    greatest(len(emails), len(verticals), len(sources), len(dates), len(regions)) > 1
        AS has_attribute_conflict
FROM seen
