-- Unmapped event names per quarter and platform.
WITH dated AS (
    SELECT *, year(event_date) || '-Q' || quarter(event_date) AS quarter
    FROM int_funnel_event_mapping
),
events AS (
    SELECT *, count(*) OVER (PARTITION BY platform, quarter) AS all_rows,
        min(event_date) OVER (PARTITION BY platform, raw_event_name) AS first_seen
    FROM dated
)
SELECT quarter, platform, raw_event_name, count(*) AS event_rows, sum(event_count) AS event_count,
    count(DISTINCT campaign_id) AS campaigns, count(*) / max(all_rows) AS row_share, first_seen
FROM events
WHERE dq_unmapped_event = 1
GROUP BY ALL
