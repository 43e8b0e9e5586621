-- The outcome of each declared test of the staging layer.
WITH tested(model, column_name, tests, accepted, contents) AS (VALUES
    ('stg_products', 'product_id', 'unique not_null', NULL,
        (SELECT list(product_id) FROM dim_product)),
    ('stg_products', 'sku', 'not_null', NULL, (SELECT list(sku) FROM dim_product)),
    ('stg_products', 'product_status', 'accepted_values', ['Active', 'Discontinued', 'Inactive'],
        (SELECT list(product_status) FROM dim_product)),
    ('stg_retailers', 'retailer_id', 'unique not_null', NULL,
        (SELECT list(retailer_id) FROM dim_retailer)),
    ('stg_retailers', 'retailer_tier', 'accepted_values', ['Tier 1', 'Tier 2', 'Tier 3'],
        (SELECT list(retailer_tier) FROM dim_retailer)),
    ('stg_retailers', 'country', 'accepted_values', ['US'],
        (SELECT list(country) FROM dim_retailer)),
    ('stg_campaigns', 'campaign_id', 'unique not_null', NULL,
        (SELECT list(campaign_id) FROM stg_campaigns)),
    ('stg_campaigns', 'platform', 'not_null', NULL, (SELECT list(platform) FROM stg_campaigns)),
    ('stg_marketing_performance', 'performance_id', 'unique not_null', NULL,
        (SELECT list(performance_id) FROM stg_marketing_performance)),
    ('stg_marketing_performance', 'campaign_id', 'not_null', NULL,
        (SELECT list(campaign_id) FROM stg_marketing_performance)),
    ('stg_marketing_performance', 'currency', 'accepted_values', ['USD'],
        (SELECT list(currency) FROM stg_marketing_performance)),
    ('stg_marketing_performance', 'attribution_window', 'accepted_values',
        ['1d_click', '7d_click', 'view_through_1d', 'platform_default'],
        (SELECT list(attribution_window) FROM stg_marketing_performance)),
    ('stg_funnel_events', 'event_id', 'unique not_null', NULL,
        (SELECT list(event_id) FROM stg_funnel_events)),
    ('stg_funnel_events', 'campaign_id', 'not_null', NULL,
        (SELECT list(campaign_id) FROM stg_funnel_events)),
    ('stg_pos_weekly', 'pos_id', 'unique not_null', NULL,
        (SELECT list(pos_id) FROM stg_pos_weekly)),
    ('stg_pos_weekly', 'on_hand_status', 'accepted_values',
        ['in_stock', 'out_of_stock', 'low_stock', 'unknown'],
        (SELECT list(on_hand_status) FROM stg_pos_weekly)),
    ('stg_pos_baseline', 'baseline_id', 'not_null', NULL,
        (SELECT list(baseline_id) FROM stg_pos_baseline)),
    ('stg_promo_calendar', 'promo_id', 'not_null', NULL,
        (SELECT list(promo_id) FROM stg_promo_calendar)),
    ('stg_ai_taxonomy_suggestions', 'suggestion_id', 'unique not_null', NULL,
        (SELECT list(suggestion_id) FROM stg_ai_taxonomy_suggestions))
),
checks AS (SELECT *, unnest(string_split(tests, ' ')) AS test FROM tested),
counted AS (
    SELECT model, column_name, value, count(*) AS copies
    FROM (SELECT model, column_name, unnest(contents) AS value FROM tested)
    GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM (
    SELECT model, column_name, test,
        if(model = 'stg_retailers' AND test = 'accepted_values', 'warn', 'error') AS severity,
        coalesce(sum(CASE
            WHEN value IS NULL THEN if(test = 'not_null', copies, 0)
            WHEN test = 'unique' THEN FLAG(copies > 1)
            WHEN test = 'accepted_values' THEN (NOT list_contains(accepted, value))::INTEGER
        END), 0) AS failures
    FROM checks LEFT JOIN counted USING (model, column_name)
    GROUP BY ALL
)
