-- Known event counts per campaign, Tuesday-to-Monday week and stage.
SELECT campaign_id, date_trunc('week', event_date - 1)::DATE AS week_start_date,
    sum(event_count * FLAG(canonical_stage = 'awareness' AND canonical_event_type = 'impression'))
        AS weekly_awareness_impressions,
    sum(event_count * FLAG(canonical_stage = 'consideration')) AS weekly_consideration_events,
    sum(event_count * FLAG(canonical_stage = 'conversion')) AS weekly_conversion_events
FROM int_funnel_event_mapping
WHERE event_count IS NOT NULL
GROUP BY ALL
