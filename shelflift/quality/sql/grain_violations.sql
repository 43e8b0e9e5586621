-- How far each fact table is from its grain. A key is null if any of its parts is.
WITH keyed(model, grain) AS (
    SELECT 'fct_marketing_performance',
        [campaign_id, platform, activity_date::VARCHAR, attribution_window]
    FROM fct_marketing_performance
    UNION ALL SELECT 'fct_funnel_performance', [event_id] FROM fct_funnel_performance
    UNION ALL SELECT 'fct_pos_weekly', [retailer_id, product_id, week_start_date::VARCHAR]
    FROM fct_pos_weekly
    UNION ALL SELECT 'fct_pos_baseline', [retailer_id, product_id, baseline_method]
    FROM fct_pos_baseline
    UNION ALL
    SELECT 'fct_marketing_lift', [campaign_id, product_id, retailer_id, week_start_date::VARCHAR]
    FROM fct_marketing_lift
),
counted AS (
    SELECT model, list_count(grain) = len(grain) AS is_whole, count(*) AS copies
    FROM keyed GROUP BY model, grain
)
SELECT model, coalesce(sum(copies), 0) AS row_count,
    coalesce(sum(copies) FILTER (NOT is_whole), 0) AS null_key_rows,
    count(*) FILTER (is_whole) AS distinct_keys,
    count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
    coalesce(max(copies) FILTER (is_whole), 0) AS max_rows_per_key,
    coalesce(sum(copies - 1) FILTER (is_whole), 0) AS surplus_rows
FROM unnest([
    'fct_marketing_performance', 'fct_funnel_performance', 'fct_pos_weekly', 'fct_pos_baseline',
    'fct_marketing_lift'
]) facts(model)
LEFT JOIN counted USING (model)
GROUP BY model
