-- The hand-kept lookup, and the supplement's rows for values that the lookup does not mention.
SELECT * REPLACE (
    AS_DATE(effective_start_date) AS effective_start_date,
    AS_DATE(effective_end_date) AS effective_end_date,
    AS_NUMBER(confidence_score) AS confidence_score
)
FROM (
    SELECT *, 'raw' AS lookup_source FROM taxonomy_lookup_raw
    UNION ALL BY NAME
    SELECT *, 'seed' AS lookup_source
    FROM taxonomy_supplement ANTI JOIN taxonomy_lookup_raw USING (taxonomy_type, raw_value)
)
