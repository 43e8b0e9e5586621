-- Flagged rows per staging table and flag, and lift rows per confidence class.
WITH flags AS (
    SELECT 'stg_products' AS source_table, COLUMNS('^dq_') FROM dim_product
    UNION ALL BY NAME
    SELECT 'stg_retailers' AS source_table, COLUMNS('^dq_') FROM dim_retailer
    UNION ALL BY NAME
    SELECT 'stg_campaigns' AS source_table, COLUMNS('^dq_') FROM stg_campaigns
    UNION ALL BY NAME
    SELECT 'stg_marketing_performance' AS source_table, dq_null_spend FROM stg_marketing_performance
    UNION ALL BY NAME
    SELECT 'stg_funnel_events' AS source_table, COLUMNS('^dq_') FROM stg_funnel_events
    UNION ALL BY NAME
    SELECT 'stg_pos_weekly' AS source_table, COLUMNS('^dq_|^is_return') FROM stg_pos_weekly
    UNION ALL BY NAME
    SELECT 'stg_pos_baseline' AS source_table, COLUMNS('^dq_|^has_') FROM stg_pos_baseline
    UNION ALL BY NAME
    SELECT 'stg_promo_calendar' AS source_table, COLUMNS('^dq_') FROM stg_promo_calendar
    UNION ALL BY NAME
    SELECT 'stg_ai_taxonomy_suggestions' AS source_table, is_pending_review
    FROM stg_ai_taxonomy_suggestions
)
SELECT source_table, dq_flag, count(*) AS count_flagged
FROM (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (source_table, dq_null_avg_sales))
    INTO NAME dq_flag VALUE is_set
)
WHERE is_set = 1
GROUP BY ALL
UNION ALL
SELECT 'fct_marketing_lift', 'lift_confidence_' || lift_confidence, count(*)
FROM fct_marketing_lift
GROUP BY lift_confidence
