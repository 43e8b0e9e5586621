-- Counts for every text column of the raw tables.
SELECT source_table, column_name,
    coalesce(sum(v.row_count), 0) AS row_count,
    coalesce(sum(v.row_count) FILTER (raw_value IS NULL), 0) AS null_rows,
    coalesce(sum(v.row_count) FILTER (trim(raw_value, ' ') = ''), 0) AS blank_rows,
    coalesce(sum(v.row_count) FILTER (AS_NUMBER(raw_value) IS NOT NULL), 0) AS number_rows,
    coalesce(sum(v.row_count) FILTER (AS_DATE(raw_value) IS NOT NULL), 0) AS date_rows,
    count(raw_value) AS distinct_values,
    count(DISTINCT lower(trim(raw_value, ' '))) AS distinct_folded,
    max(length(raw_value)) AS max_length
FROM (
    SELECT DISTINCT table_name AS source_table, column_name FROM information_schema.columns
    WHERE ends_with(table_name, '_raw') AND data_type = 'VARCHAR'
)
LEFT JOIN raw_text_values v USING (source_table, column_name)
GROUP BY ALL
