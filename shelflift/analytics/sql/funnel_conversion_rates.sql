-- The funnel of each campaign and platform.
SELECT *,
    RATIO(consideration_events, awareness_events) AS consideration_rate,
    RATIO(conversion_events, consideration_events) AS conversion_rate
FROM (
    SELECT campaign_id, platform,
        sum(event_count * FLAG(canonical_stage = 'awareness')) AS awareness_events,
        sum(event_count * FLAG(canonical_stage = 'consideration')) AS consideration_events,
        sum(event_count * FLAG(canonical_stage = 'conversion')) AS conversion_events,
        sum(event_count * dq_unmapped_event) AS unmapped_events,
        sum(event_count * FLAG(canonical_stage = 'conversion' AND requires_human_review = 1))
            AS unreviewed_conversions
    FROM int_funnel_event_mapping
    WHERE event_count IS NOT NULL
    GROUP BY ALL
)
