SELECT table_name, column_name, row_count - filled AS null_count, row_count
FROM (
    SELECT 'leads' AS table_name, count() AS row_count, count(COLUMNS(*)) FROM leads
    UNION ALL BY NAME
    SELECT 'conversions' AS table_name, count() AS row_count, count(COLUMNS(*)) FROM conversions
)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
