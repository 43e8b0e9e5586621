-- Platform events, typed and standardized.
SELECT event_id, campaign_id,
    coalesce(target, e.platform) AS platform, e.platform AS platform_raw,
    AS_DATE(e.event_date) AS event_date,
    lower(trim(e.raw_event_name, ' ')) AS raw_event_name,
    e.raw_event_name AS raw_event_name_original,
    AS_WHOLE(raw_event_count) AS event_count,
    (AS_NUMBER(raw_event_count) IS NULL)::INTEGER AS dq_null_event_count,
    platform_definition_note
FROM platform_funnel_events_raw e
LEFT JOIN spelling_targets ON field = 'platform' AND spelling = e.platform
