-- Standardized campaigns with their product key checked.
WITH known AS (SELECT unnest([product_id, sku, upper(sku)]) AS form FROM products_raw)
SELECT campaign_id, campaign_name,
    regexp_replace(lower(m.campaign_code), '[- ]', '_', 'g') AS campaign_code,
    m.campaign_code AS campaign_code_raw,
    coalesce(a.target, m.platform) AS platform, m.platform AS platform_raw,
    AS_DATE(m.start_date) AS start_date, AS_DATE(m.end_date) AS end_date,
    AS_DATE(m.end_date) - AS_DATE(m.start_date) AS duration_days,
    coalesce(b.target, m.funnel_stage) AS funnel_stage, m.funnel_stage AS funnel_stage_raw,
    campaign_type, coalesce(c.target, m.region) AS region, mapped_product_key,
    (starts_with(upper(mapped_product_key), 'SKU-') IS TRUE)::INTEGER AS dq_product_key_is_sku,
    (mapped_product_key IS NOT NULL
        AND NOT EXISTS (FROM known WHERE form = mapped_product_key))::INTEGER
        AS dq_orphaned_product_key
FROM marketing_campaigns_raw m
LEFT JOIN spelling_targets a ON a.field = 'platform' AND a.spelling = m.platform
LEFT JOIN spelling_targets b ON b.field = 'funnel_stage' AND b.spelling = m.funnel_stage
LEFT JOIN spelling_targets c ON c.field = 'region' AND c.spelling = m.region
