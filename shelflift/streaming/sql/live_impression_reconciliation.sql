-- The impressions of both ad feeds per campaign day, under the default tolerance.
WITH delivered AS (
    SELECT campaign_id, activity_date, sum(impressions) AS performance_impressions
    FROM standard_performance WHERE impressions IS NOT NULL GROUP BY ALL
),
shown AS (
    SELECT campaign_id, event_date AS activity_date, sum(event_count) AS funnel_impressions
    FROM (SELECT DISTINCT * FROM int_funnel_event_mapping)
    WHERE canonical_event_type = 'impression' AND event_count IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN funnel_impressions IS NULL THEN 'performance_only'
        WHEN performance_impressions IS NULL THEN 'funnel_only'
        WHEN 20 * abs(funnel_impressions - performance_impressions) <= abs(performance_impressions)
            THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM delivered FULL JOIN shown USING (campaign_id, activity_date)
WHERE activity_date IS NOT NULL
