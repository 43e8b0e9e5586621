-- Staged records with a key that does not resolve.
WITH product_keys(source_table, record_id, key_value) AS (
    SELECT 'stg_campaigns', campaign_id, mapped_product_key FROM stg_campaigns
    UNION ALL SELECT 'stg_pos_weekly', pos_id, product_key FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_baseline', baseline_id, product_key FROM stg_pos_baseline
),
retailer_keys(source_table, record_id, key_value) AS (
    SELECT 'stg_pos_weekly', pos_id, retailer_id FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_baseline', baseline_id, retailer_id FROM stg_pos_baseline
    UNION ALL SELECT 'stg_promo_calendar', promo_id, retailer_id FROM stg_promo_calendar
),
campaign_keys(source_table, record_id, key_value) AS (
    SELECT 'stg_marketing_performance', performance_id, campaign_id FROM stg_marketing_performance
    UNION ALL SELECT 'stg_funnel_events', event_id, campaign_id FROM stg_funnel_events
)
SELECT k.*, 'unresolvable_product' AS reason
FROM product_keys k LEFT JOIN key_products ON raw_key = key_value
WHERE product_id IS NULL
UNION ALL
SELECT *, 'unknown_retailer' FROM retailer_keys ANTI JOIN dim_retailer ON retailer_id = key_value
UNION ALL
SELECT k.*, if(campaign_id IS NULL, 'unknown_campaign', 'campaign_without_product')
FROM campaign_keys k LEFT JOIN dim_campaign ON campaign_id = key_value
WHERE product_id IS NULL
