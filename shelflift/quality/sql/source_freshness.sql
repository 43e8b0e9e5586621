-- The latest delivery of each sender, under the default limits.
WITH ad_rows(source_table, platform, data_day, loaded_at) AS (
    SELECT 'marketing_performance_raw', platform, activity_date, loaded_at
    FROM marketing_performance_raw
    UNION ALL SELECT 'platform_funnel_events_raw', platform, event_date, loaded_at
    FROM platform_funnel_events_raw
),
deliveries(source_table, sender, data_day, load_day) AS (
    SELECT 'retail_pos_weekly_raw', upper(retailer_id), AS_DATE(week_start_date), loaded_at::DATE
    FROM retail_pos_weekly_raw
    UNION ALL SELECT source_table, coalesce(target, platform), AS_DATE(data_day), loaded_at::DATE
    FROM ad_rows LEFT JOIN spelling_targets ON field = 'platform' AND spelling = platform
)
SELECT *, if(age_days > 28, 'error', if(age_days > 14, 'warn', 'pass')) AS status
FROM (
    SELECT source_table, sender, count(*) AS row_count, max(load_day) AS last_load_date,
        max(data_day) AS latest_data_date, count(*) FILTER (load_day - data_day > 14) AS late_rows,
        max(max(load_day)) OVER () - max(load_day) AS age_days
    FROM deliveries
    GROUP BY source_table, sender
)
