-- The rows of each feed that break each rule.
WITH cells AS (
    SELECT 'retail_pos_weekly_raw' AS source_table, column_name, value
    FROM retail_pos_weekly_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        retailer_id, product_key, week_start_date, units_sold, gross_sales
    ))
    UNION ALL
    SELECT 'marketing_performance_raw', column_name, value
    FROM marketing_performance_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        platform, attribution_window, currency, activity_date,
        spend, impressions, clicks, conversions, revenue_attributed
    ))
    UNION ALL
    SELECT 'platform_funnel_events_raw', column_name, value
    FROM platform_funnel_events_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        platform, raw_event_name, event_date, raw_event_count
    ))
),
judged AS (
    SELECT source_table, column_name,
        count(*) OVER (PARTITION BY source_table, column_name) AS all_rows,
        CASE
            WHEN coalesce(trim(value, ' '), '') = '' THEN 'missing'
            WHEN column_name IN (
                'retailer_id', 'product_key', 'platform', 'attribution_window', 'currency',
                'raw_event_name'
            ) THEN NULL
            WHEN ends_with(column_name, '_date') THEN CASE
                WHEN AS_DATE(value) IS NULL THEN 'not_a_date'
                WHEN column_name = 'week_start_date' AND isodow(AS_DATE(value)) > 1
                    THEN 'not_monday'
            END
            WHEN AS_NUMBER(value) IS NULL THEN 'not_a_number'
            WHEN AS_NUMBER(value) < 0 AND source_table <> 'retail_pos_weekly_raw' THEN 'negative'
        END AS rule
    FROM cells
)
SELECT source_table, column_name, rule, count(*) AS failed_rows,
    count(*) / max(all_rows) AS failed_share
FROM judged
WHERE rule IS NOT NULL
GROUP BY ALL
