-- Events with their funnel stage and type.
SELECT * REPLACE (coalesce(requires_human_review, 0) AS requires_human_review),
    FLAG(canonical_stage IS NULL) AS dq_unmapped_event
FROM stg_funnel_events LEFT JOIN funnel_event_map USING (platform, raw_event_name)
