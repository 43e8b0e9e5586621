-- The supplement with the promoted suggestions.
SELECT taxonomy_type, raw_value, canonical_value, AS_NUMBER(confidence_score) AS confidence_score
FROM taxonomy_supplement
UNION ALL BY NAME
SELECT * FROM promoted_suggestions
