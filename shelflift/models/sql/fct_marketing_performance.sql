-- Performance records with campaign context and rounded efficiency.
SELECT p.* EXCLUDE (dq_duplicate_record), c.product_id, c.funnel_stage, c.campaign_type,
    ROUNDED_RATIO(1000 * spend, impressions, 4) AS cpm,
    ROUNDED_RATIO(spend, clicks, 4) AS cpc,
    ROUNDED_RATIO(clicks, impressions, 6) AS ctr,
    ROUNDED_RATIO(conversions, clicks, 6) AS cvr,
    ROUNDED_RATIO(revenue_attributed, spend, 4) AS roas,
    FLAG(attribution_window = '7d_click') AS is_standard_attribution_window
FROM stg_marketing_performance p LEFT JOIN dim_campaign c USING (campaign_id)
