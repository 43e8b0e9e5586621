-- The number of rows in each of the 24 tables.
SELECT * FROM (VALUES
    ('stg_taxonomy_lookup', 'staging', (SELECT count(*) FROM stg_taxonomy_lookup)),
    ('stg_pos_weekly', 'staging', (SELECT count(*) FROM stg_pos_weekly)),
    ('stg_marketing_performance', 'staging', (SELECT count(*) FROM stg_marketing_performance)),
    ('stg_funnel_events', 'staging', (SELECT count(*) FROM stg_funnel_events)),
    ('stg_products', 'staging', (SELECT count(*) FROM dim_product)),
    ('stg_retailers', 'staging', (SELECT count(*) FROM dim_retailer)),
    ('stg_campaigns', 'staging', (SELECT count(*) FROM stg_campaigns)),
    ('stg_pos_baseline', 'staging', (SELECT count(*) FROM stg_pos_baseline)),
    ('stg_promo_calendar', 'staging', (SELECT count(*) FROM stg_promo_calendar)),
    ('stg_ai_taxonomy_suggestions', 'staging', (SELECT count(*) FROM stg_ai_taxonomy_suggestions)),
    ('int_product_key_resolution', 'intermediate',
        (SELECT count(*) FROM int_product_key_resolution)),
    ('int_funnel_event_mapping', 'intermediate', (SELECT count(*) FROM int_funnel_event_mapping)),
    ('int_date_spine', 'intermediate', (SELECT count(*) FROM dim_date)),
    ('dim_product', 'marts', (SELECT count(*) FROM dim_product)),
    ('dim_retailer', 'marts', (SELECT count(*) FROM dim_retailer)),
    ('dim_campaign', 'marts', (SELECT count(*) FROM dim_campaign)),
    ('dim_date', 'marts', (SELECT count(*) FROM dim_date)),
    ('fct_marketing_performance', 'marts', (SELECT count(*) FROM fct_marketing_performance)),
    ('fct_funnel_performance', 'marts', (SELECT count(*) FROM fct_funnel_performance)),
    ('fct_pos_weekly', 'marts', (SELECT count(*) FROM fct_pos_weekly)),
    ('fct_pos_baseline', 'marts', (SELECT count(*) FROM fct_pos_baseline)),
    ('fct_marketing_lift', 'marts', (SELECT count(*) FROM fct_marketing_lift)),
    ('rpt_marketing_effectiveness', 'reporting',
        (SELECT count(*) FROM rpt_marketing_effectiveness)),
    ('mart_data_quality_summary', 'reporting', (SELECT count(*) FROM mart_data_quality_summary))
) counts(model, layer, row_count)
