-- Unanimously approved mappings for values that neither mapping table mentions.
SELECT * FROM (
    SELECT suggested_taxonomy_type AS taxonomy_type, raw_value,
        min(suggested_canonical_value) AS canonical_value,
        max(model_confidence) AS confidence_score, min(suggestion_id) AS suggestion_id
    FROM stg_ai_taxonomy_suggestions
    WHERE is_approved = 1
        AND suggested_taxonomy_type || raw_value || suggested_canonical_value IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT suggested_canonical_value) = 1
)
ANTI JOIN taxonomy_lookup_raw USING (taxonomy_type, raw_value)
ANTI JOIN taxonomy_supplement USING (taxonomy_type, raw_value)
