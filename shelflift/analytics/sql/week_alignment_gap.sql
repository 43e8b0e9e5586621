-- Weekly spend under both week labels.
WITH reported AS (
    SELECT campaign_id, date_trunc('week', activity_date - 1)::DATE AS week_start_date,
        sum(spend) AS spend
    FROM standard_performance WHERE activity_date IS NOT NULL GROUP BY ALL
),
aligned AS (
    SELECT campaign_id, date_trunc('week', activity_date)::DATE AS week_start_date,
        sum(spend) AS spend
    FROM standard_performance WHERE activity_date IS NOT NULL GROUP BY ALL
)
SELECT campaign_id, week_start_date,
    coalesce(reported.spend, 0) AS report_week_spend,
    coalesce(aligned.spend, 0) AS calendar_week_spend,
    calendar_week_spend - report_week_spend AS spend_gap
FROM reported FULL JOIN aligned USING (campaign_id, week_start_date)
