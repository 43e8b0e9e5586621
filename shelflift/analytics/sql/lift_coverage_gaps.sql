-- Whether each campaign is measurable, and its spend outside the report.
WITH measured AS (
    SELECT campaign_id, count(DISTINCT week_start_date) AS weeks,
        count(DISTINCT week_start_date) FILTER (lift_confidence = 'clean') AS clean,
        bool_or(lift_confidence = 'confounded') AS is_confounded
    FROM fct_marketing_lift GROUP BY ALL
),
spent AS (SELECT campaign_id, sum(weekly_spend) AS total FROM weekly_campaign_spend GROUP BY ALL),
missed AS (
    SELECT campaign_id, sum(weekly_spend) AS unreported
    FROM weekly_campaign_spend ANTI JOIN fct_marketing_lift USING (campaign_id, week_start_date)
    GROUP BY ALL
)
SELECT campaign_id,
    CASE
        WHEN product_id IS NULL THEN 'no_product'
        WHEN duration_days IS NULL OR duration_days < 0 THEN 'bad_dates'
        WHEN weeks IS NULL THEN 'no_sales'
        WHEN clean > 0 THEN 'measurable'
        WHEN is_confounded THEN 'confounded_only'
        ELSE 'incomplete_data'
    END AS status,
    coalesce(weeks, 0) AS measured_weeks, coalesce(clean, 0) AS clean_weeks,
    coalesce(total, 0) AS total_spend, coalesce(unreported, 0) AS unreported_spend
FROM dim_campaign
LEFT JOIN measured USING (campaign_id)
LEFT JOIN spent USING (campaign_id)
LEFT JOIN missed USING (campaign_id)
