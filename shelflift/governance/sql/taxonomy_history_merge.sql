-- One version per change of a mapping.
WITH changes AS (
    SELECT *, coalesce(effective_start_date, DATE '1900-01-01') AS valid_from
    FROM stg_taxonomy_lookup
    WHERE taxonomy_type || raw_value || canonical_value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY taxonomy_type, raw_value, valid_from
        ORDER BY canonical_value, effective_end_date DESC NULLS FIRST
    )
)
SELECT taxonomy_type, raw_value, valid_from,
    least(effective_end_date, lead(valid_from) OVER in_time - 1) AS valid_to,
    canonical_value, row_number() OVER in_time AS version
FROM changes
WINDOW in_time AS (PARTITION BY taxonomy_type, raw_value ORDER BY valid_from)
