-- Feed values whose dated mapping differs from the undated one.
WITH feeds AS (
    SELECT 'retail_pos_weekly_raw' AS source_table, AS_DATE(week_start_date) AS data_day,
        on_hand_status, region, country
    FROM retail_pos_weekly_raw
    UNION ALL BY NAME
    SELECT 'marketing_performance_raw' AS source_table, AS_DATE(activity_date) AS data_day,
        platform, attribution_window, currency
    FROM marketing_performance_raw
    UNION ALL BY NAME
    SELECT 'platform_funnel_events_raw' AS source_table, AS_DATE(event_date) AS data_day, platform
    FROM platform_funnel_events_raw
)
SELECT source_table, column_name, v.raw_value,
    coalesce(canonical_value, if(column_name = 'on_hand_status', 'unknown', v.raw_value))
        AS as_of_value,
    normalized_value AS undated_value,
    count(*) AS row_count, min(data_day) AS first_date, max(data_day) AS last_date
FROM (
    UNPIVOT feeds ON COLUMNS(* EXCLUDE (source_table, data_day))
    INTO NAME column_name VALUE raw_value
) v
JOIN taxonomy_normalize_values USING (source_table, column_name, raw_value)
LEFT JOIN taxonomy_history_merge h ON taxonomy_type = column_name AND h.raw_value = v.raw_value
    AND data_day BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
WHERE data_day IS NOT NULL AND as_of_value <> undated_value
GROUP BY ALL
