-- Every value of every text column of the raw tables, with its number of rows.
SELECT source_table, column_name, raw_value, count(*) AS row_count
FROM (
    SELECT 'retail_pos_weekly_raw' AS source_table, column_name, raw_value
    FROM retail_pos_weekly_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE loaded_at)))
    UNION ALL SELECT 'marketing_performance_raw', column_name, raw_value
    FROM marketing_performance_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (load_seq, loaded_at))))
    UNION ALL SELECT 'platform_funnel_events_raw', column_name, raw_value
    FROM platform_funnel_events_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE loaded_at)))
    UNION ALL SELECT 'pos_baseline_history_raw', * FROM pos_baseline_history_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'promo_calendar_raw', * FROM promo_calendar_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'marketing_campaigns_raw', * FROM marketing_campaigns_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products_raw', * FROM products_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ai_taxonomy_suggestions_raw', * FROM ai_taxonomy_suggestions_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'retailers_raw', * FROM retailers_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'taxonomy_lookup_raw', * FROM taxonomy_lookup_raw
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
