-- Claimed revenue beside observed lift, per campaign.
WITH claimed AS (
    SELECT campaign_id, sum(spend) AS spend, sum(revenue_attributed) AS revenue_attributed
    FROM standard_performance GROUP BY ALL
),
observed AS (
    SELECT campaign_id,
        sum(absolute_sales_lift) FILTER (lift_confidence = 'clean') AS clean_sales_lift,
        sum(absolute_sales_lift) FILTER (lift_confidence = 'confounded') AS confounded_sales_lift
    FROM fct_marketing_lift GROUP BY ALL
)
SELECT *,
    RATIO(revenue_attributed, spend) AS platform_roas,
    RATIO(clean_sales_lift, spend) AS lift_per_dollar,
    revenue_attributed - clean_sales_lift::DECIMAL(38, 6) AS claim_gap
FROM (SELECT campaign_id, product_id FROM dim_campaign)
LEFT JOIN claimed USING (campaign_id)
LEFT JOIN observed USING (campaign_id)
