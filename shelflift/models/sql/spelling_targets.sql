-- What each mapped spelling of a governed column becomes.
SELECT taxonomy_type AS field, raw_value AS spelling, min(canonical_value) AS target
FROM stg_taxonomy_lookup
WHERE canonical_value IS NOT NULL AND (taxonomy_type <> 'product_status' OR lookup_source = 'raw')
GROUP BY ALL
