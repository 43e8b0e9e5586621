-- The event map after confirmed names are merged in, with the events that each row covers.
WITH confirmed AS (
    SELECT lower(trim(raw_value, ' ')) AS raw_event_name, min(suggested_canonical_value) AS kind
    FROM stg_ai_taxonomy_suggestions
    WHERE is_approved = 1 AND suggested_taxonomy_type = 'funnel_event' AND trim(raw_value, ' ') <> ''
        AND suggested_canonical_value
            IN ('impression', 'video_view', 'click', 'page_view', 'engaged_view', 'purchase')
    GROUP BY 1 HAVING count(DISTINCT suggested_canonical_value) = 1
),
merged AS (
    SELECT platform, raw_event_name, canonical_stage, canonical_event_type,
        if(kind = canonical_event_type, 0, m.requires_human_review) AS requires_human_review,
        if(kind = canonical_event_type AND m.requires_human_review = 1, 'signed_off', 'kept') AS action
    FROM funnel_event_map m LEFT JOIN confirmed USING (raw_event_name)
    UNION
    SELECT platform, raw_event_name,
        CASE WHEN kind IN ('impression', 'video_view') THEN 'awareness'
            WHEN kind = 'purchase' THEN 'conversion' ELSE 'consideration' END,
        kind, 0, 'added'
    FROM fct_funnel_performance JOIN confirmed USING (raw_event_name)
    WHERE dq_unmapped_event = 1 AND platform IN (SELECT platform FROM funnel_event_map)
)
SELECT merged.*, count(event_id) AS event_rows, sum(event_count)::BIGINT AS event_count
FROM merged LEFT JOIN stg_funnel_events USING (platform, raw_event_name)
GROUP BY ALL
