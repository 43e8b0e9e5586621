-- Totals and efficiency by platform and stage, at four levels.
SELECT *,
    RATIO(1000 * spend, impressions) AS cpm, RATIO(spend, clicks) AS cpc,
    RATIO(clicks, impressions) AS ctr, RATIO(conversions, clicks) AS cvr,
    RATIO(revenue_attributed, spend) AS roas
FROM (
    SELECT ['platform_stage', 'platform', 'stage', 'total'][grouping(p.platform, funnel_stage) + 1]
            AS level,
        p.platform, funnel_stage, count(DISTINCT campaign_id) AS campaigns,
        sum(COLUMNS('^(spend|impressions|clicks|conversions|revenue_attributed)$'))
    FROM standard_performance p LEFT JOIN stg_campaigns USING (campaign_id)
    GROUP BY CUBE (p.platform, funnel_stage)
    HAVING count(*) > 0
)
