-- The first loaded copy of each performance record, typed and standardized.
SELECT performance_id, campaign_id,
    coalesce(a.target, p.platform) AS platform, p.platform AS platform_raw,
    AS_DATE(p.activity_date) AS activity_date,
    AS_NUMBER(p.spend) AS spend,
    AS_WHOLE(p.impressions) AS impressions,
    AS_WHOLE(p.reach) AS reach,
    AS_WHOLE(p.clicks) AS clicks,
    AS_WHOLE(p.link_clicks) AS link_clicks,
    AS_WHOLE(p.video_views) AS video_views,
    AS_WHOLE(p.engagements) AS engagements,
    AS_WHOLE(p.conversions) AS conversions,
    AS_NUMBER(p.revenue_attributed) AS revenue_attributed,
    coalesce(b.target, p.attribution_window) AS attribution_window,
    p.attribution_window AS attribution_window_raw,
    coalesce(c.target, p.currency) AS currency,
    FLAG(copies > 1) AS dq_duplicate_record,
    (AS_NUMBER(p.spend) IS NULL)::INTEGER AS dq_null_spend
FROM ranked_performance p
LEFT JOIN spelling_targets a ON a.field = 'platform' AND a.spelling = p.platform
LEFT JOIN spelling_targets b ON b.field = 'attribution_window' AND b.spelling = p.attribution_window
LEFT JOIN spelling_targets c ON c.field = 'currency' AND c.spelling = p.currency
WHERE copy_number = 1
