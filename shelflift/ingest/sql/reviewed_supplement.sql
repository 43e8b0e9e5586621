-- The supplement after a trip through CSV, where empty text becomes null.
SELECT * REPLACE (
    AS_DATE(effective_start_date) AS effective_start_date,
    AS_NUMBER(confidence_score) AS confidence_score
)
FROM (SELECT nullif(COLUMNS(*), '') FROM taxonomy_supplement)
