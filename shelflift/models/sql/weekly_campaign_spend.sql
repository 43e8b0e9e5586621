-- Standard performance per campaign and Tuesday-to-Monday week.
SELECT *,
    ROUNDED_RATIO(1000 * weekly_spend, weekly_impressions, 2) AS weekly_cpm,
    ROUNDED_RATIO(weekly_revenue_attributed, weekly_spend, 2) AS weekly_roas
FROM (
    SELECT campaign_id, date_trunc('week', activity_date - 1)::DATE AS week_start_date,
        sum(COLUMNS('^(spend|impressions|clicks|conversions|revenue_attributed)$')) AS "weekly_\1"
    FROM standard_performance
    GROUP BY ALL
)
