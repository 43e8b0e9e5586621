-- The report's totals per campaign, with each week's advertising counted once.
WITH advertising AS (
    SELECT campaign_id, sum(weekly_spend) AS spend, sum(weekly_conversion_events) AS conversion_events
    FROM (
        SELECT DISTINCT campaign_id, week_start_date, weekly_spend, weekly_conversion_events
        FROM rpt_marketing_effectiveness
    )
    GROUP BY ALL
)
SELECT campaign_id, count(*) AS report_rows,
    count(*) FILTER (lift_confidence = 'clean') AS clean_rows,
    sum(absolute_sales_lift) FILTER (lift_confidence = 'clean') AS clean_sales_lift,
    spend, conversion_events
FROM rpt_marketing_effectiveness JOIN advertising USING (campaign_id)
GROUP BY ALL
