-- The outcome of each declared test of the layers above staging.
WITH tested(model, column_name, tests, accepted, contents) AS (VALUES
    ('int_product_key_resolution', 'raw_key', 'unique not_null', NULL,
        (SELECT list(raw_key) FROM int_product_key_resolution)),
    ('int_product_key_resolution', 'resolution_method', 'accepted_values',
        ['product_id_match', 'sku_match', 'unresolvable'],
        (SELECT list(resolution_method) FROM int_product_key_resolution)),
    ('int_funnel_event_mapping', 'event_id', 'unique not_null', NULL,
        (SELECT list(event_id) FROM int_funnel_event_mapping)),
    ('int_date_spine', 'date_day', 'unique not_null', NULL,
        (SELECT list(date_day::VARCHAR) FROM dim_date)),
    ('dim_product', 'product_id', 'unique not_null', NULL,
        (SELECT list(product_id) FROM dim_product)),
    ('dim_retailer', 'retailer_id', 'unique not_null', NULL,
        (SELECT list(retailer_id) FROM dim_retailer)),
    ('dim_campaign', 'campaign_id', 'unique not_null', NULL,
        (SELECT list(campaign_id) FROM dim_campaign)),
    ('dim_date', 'date_day', 'unique not_null', NULL,
        (SELECT list(date_day::VARCHAR) FROM dim_date)),
    ('fct_marketing_performance', 'performance_id', 'unique not_null', NULL,
        (SELECT list(performance_id) FROM fct_marketing_performance)),
    ('fct_marketing_performance', 'campaign_id', 'not_null relationships', NULL,
        (SELECT list(campaign_id) FROM fct_marketing_performance)),
    ('fct_funnel_performance', 'event_id', 'unique not_null', NULL,
        (SELECT list(event_id) FROM fct_funnel_performance)),
    ('fct_pos_weekly', 'pos_id', 'unique not_null', NULL,
        (SELECT list(pos_id) FROM fct_pos_weekly)),
    ('fct_pos_baseline', 'baseline_id', 'not_null', NULL,
        (SELECT list(baseline_id) FROM fct_pos_baseline)),
    ('fct_marketing_lift', 'lift_confidence', 'accepted_values',
        ['clean', 'confounded', 'incomplete', 'unresolvable'],
        (SELECT list(lift_confidence) FROM fct_marketing_lift)),
    ('mart_data_quality_summary', 'source_table', 'not_null', NULL,
        (SELECT list(source_table) FROM mart_data_quality_summary)),
    ('mart_data_quality_summary', 'dq_flag', 'not_null', NULL,
        (SELECT list(dq_flag) FROM mart_data_quality_summary))
),
checks AS (SELECT *, unnest(string_split(tests, ' ')) AS test FROM tested),
counted AS (
    SELECT model, column_name, value, count(*) AS copies
    FROM (SELECT model, column_name, unnest(contents) AS value FROM tested)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT model, column_name, test, 'error' AS severity,
        coalesce(sum(CASE
            WHEN value IS NULL THEN if(test = 'not_null', copies, 0)
            WHEN test = 'unique' THEN FLAG(copies > 1)
            WHEN test = 'accepted_values' THEN (NOT list_contains(accepted, value))::INTEGER
            WHEN test = 'relationships' THEN if(campaign_id IS NULL, copies, 0)
        END), 0) AS failures
    FROM checks
    LEFT JOIN counted USING (model, column_name)
    LEFT JOIN dim_campaign ON campaign_id = value
    GROUP BY ALL
)
