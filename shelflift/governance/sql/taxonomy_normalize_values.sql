-- Every spelling of every governed column, and what it becomes.
SELECT source_table, column_name, raw_value,
    coalesce(target, if(column_name = 'on_hand_status', 'unknown', raw_value)) AS normalized_value,
    FLAG(target IS NOT NULL) AS is_mapped, row_count
FROM raw_text_values LEFT JOIN spelling_targets ON field = column_name AND spelling = raw_value
WHERE column_name IN (
    'product_status', 'channel', 'region', 'country', 'retailer_tier', 'platform', 'funnel_stage',
    'attribution_window', 'currency', 'on_hand_status'
)
