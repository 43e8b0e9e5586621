-- Campaign totals, efficiency and ranks.
WITH totals AS (
    SELECT campaign_id, c.platform, funnel_stage, campaign_type,
        sum(COLUMNS('^(spend|impressions|clicks|conversions|revenue_attributed)$'))
    FROM stg_campaigns c LEFT JOIN standard_performance USING (campaign_id)
    GROUP BY ALL
)
SELECT *,
    RATIO(1000 * spend, impressions) AS cpm, RATIO(spend, clicks) AS cpc,
    RATIO(clicks, impressions) AS ctr, RATIO(conversions, clicks) AS cvr,
    RATIO(revenue_attributed, spend) AS roas,
    if(spend IS NULL, NULL, rank() OVER (ORDER BY spend DESC NULLS LAST)) AS spend_rank,
    if(roas IS NULL, NULL, rank() OVER (
        PARTITION BY funnel_stage
        ORDER BY ROUNDED_RATIO(revenue_attributed, spend, 4) DESC NULLS LAST
    )) AS roas_rank_in_stage
FROM totals
