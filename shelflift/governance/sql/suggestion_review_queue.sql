-- Pending proposals, numbered within their type.
WITH proposals AS (
    SELECT suggested_taxonomy_type, raw_value, suggested_canonical_value,
        min(suggestion_id) FILTER (is_pending_review = 1) AS suggestion_id,
        sum(is_pending_review) AS pending_count,
        max(model_confidence) FILTER (is_pending_review = 1) AS top_confidence,
        sum(is_rejected) AS times_rejected
    FROM stg_ai_taxonomy_suggestions
    WHERE suggested_taxonomy_type || raw_value || suggested_canonical_value IS NOT NULL
    GROUP BY ALL
),
unmapped AS (
    SELECT column_name AS suggested_taxonomy_type, raw_value, sum(row_count) AS at_stake
    FROM taxonomy_normalize_values WHERE is_mapped = 0 GROUP BY ALL
)
SELECT proposals.*, coalesce(at_stake, 0) AS unmapped_rows,
    row_number() OVER (
        PARTITION BY suggested_taxonomy_type
        ORDER BY top_confidence DESC NULLS LAST, at_stake DESC NULLS LAST, suggestion_id
    ) AS queue_position
FROM proposals NATURAL LEFT JOIN unmapped
WHERE pending_count > 0
