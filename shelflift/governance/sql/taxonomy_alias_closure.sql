-- Where each mapping ends if steps are followed one at a time, without visiting a value twice.
WITH RECURSIVE steps AS (
    SELECT taxonomy_type, raw_value, min(canonical_value) AS first_value
    FROM stg_taxonomy_lookup
    WHERE taxonomy_type || raw_value || canonical_value IS NOT NULL
    GROUP BY ALL
),
moves AS (SELECT * FROM steps WHERE raw_value <> first_value),
walks(taxonomy_type, raw_value, reached, visited) AS (
    SELECT taxonomy_type, raw_value, raw_value, [raw_value] FROM steps
    UNION ALL
    SELECT w.taxonomy_type, w.raw_value, first_value, list_append(visited, first_value)
    FROM walks w JOIN moves m ON m.taxonomy_type = w.taxonomy_type AND m.raw_value = reached
    WHERE NOT list_contains(visited, first_value)
),
ends AS (
    SELECT taxonomy_type, raw_value, reached AS final_value, len(visited) - 1 AS hops
    FROM walks w ANTI JOIN moves m ON m.taxonomy_type = w.taxonomy_type AND m.raw_value = reached
),
used AS (
    SELECT column_name AS taxonomy_type, raw_value, sum(row_count) AS source_rows
    FROM taxonomy_normalize_values GROUP BY ALL
)
SELECT * REPLACE (coalesce(source_rows, 0) AS source_rows), FLAG(hops IS NULL) AS is_cyclic
FROM steps NATURAL LEFT JOIN ends NATURAL LEFT JOIN used
