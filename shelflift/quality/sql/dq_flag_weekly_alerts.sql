-- Watched flags by week of arrival, against the week before.
WITH flags AS (
    SELECT 'stg_pos_weekly' AS source_table, loaded_at,
        FLAG(units < 0) AS is_return_adjustment,
        (starts_with(upper(product_key), 'SKU-') IS TRUE)::INTEGER AS dq_product_key_is_sku,
        FLAG(is_unknown_product) AS dq_orphaned_product_key,
        FLAG(is_unknown_retailer) AS dq_orphaned_retailer_id,
        FLAG(units < 0 AND sales > 0) AS dq_units_sales_sign_mismatch,
        FLAG(copies > 1) AS dq_duplicate_grain
    FROM ranked_sales WHERE copy_number = 1
    UNION ALL BY NAME
    SELECT 'stg_marketing_performance' AS source_table, loaded_at, COLUMNS('^dq_')
    FROM stg_marketing_performance JOIN ranked_performance USING (performance_id)
    WHERE copy_number = 1
    UNION ALL BY NAME
    SELECT 'fct_funnel_performance' AS source_table, loaded_at, COLUMNS('^dq_')
    FROM int_funnel_event_mapping
    JOIN (SELECT DISTINCT event_id, loaded_at FROM platform_funnel_events_raw) USING (event_id)
),
weekly AS (
    SELECT source_table, dq_flag, date_trunc('week', loaded_at)::DATE AS load_week,
        count(*) AS row_count, sum(is_set) AS count_flagged
    FROM (UNPIVOT flags ON COLUMNS('^(dq|is)_') INTO NAME dq_flag VALUE is_set)
    GROUP BY ALL
)
SELECT *, FLAG(count_flagged > previous_count) AS is_alert
FROM (
    SELECT this.*,
        if(this.load_week > min(this.load_week) OVER (PARTITION BY this.source_table),
            coalesce(earlier.count_flagged, 0), NULL) AS previous_count
    FROM weekly this
    LEFT JOIN weekly earlier ON earlier.source_table = this.source_table
        AND earlier.dq_flag = this.dq_flag AND earlier.load_week = this.load_week - 7
)
