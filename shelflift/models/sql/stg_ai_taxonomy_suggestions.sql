-- Suggestions with their review state.
SELECT * EXCLUDE (verdict, is_unset) REPLACE (AS_NUMBER(model_confidence) AS model_confidence),
    FLAG(verdict = 'accepted') AS is_approved,
    FLAG(verdict = 'rejected') AS is_rejected,
    FLAG(reviewed_flag = 'N' OR is_unset) AS is_pending_review
FROM (
    SELECT *,
        if(reviewed_flag = 'Y', lower(reviewer_decision), NULL) AS verdict,
        coalesce(trim(reviewed_flag, ' '), '') = '' AS is_unset
    FROM ai_taxonomy_suggestions_raw
)
