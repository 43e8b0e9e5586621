-- Lift rows with names and the week's advertising.
SELECT * EXCLUDE (seasonality_index, dq_null_avg_units, has_multiple_baseline_methods)
FROM fct_marketing_lift
NATURAL LEFT JOIN (SELECT campaign_id, campaign_name FROM dim_campaign)
NATURAL LEFT JOIN (SELECT COLUMNS('^(product_|category|franchise)') FROM dim_product)
NATURAL LEFT JOIN (SELECT * EXCLUDE (region, country) FROM dim_retailer)
NATURAL LEFT JOIN weekly_campaign_spend
NATURAL LEFT JOIN weekly_campaign_funnel
