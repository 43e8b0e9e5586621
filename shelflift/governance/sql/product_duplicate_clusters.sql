-- Products connected by shared SKUs or near names, found by comparing all of a franchise.
WITH RECURSIVE keyed AS (
    SELECT *, nullif(regexp_replace(lower(product_name), '[^a-z0-9]', '', 'g'), '') AS name_key
    FROM dim_product
),
links AS (
    SELECT * FROM (
        SELECT a.product_id AS a, b.product_id AS b
        FROM keyed a JOIN keyed b USING (sku) WHERE trim(sku, ' ') <> ''
        UNION ALL
        SELECT a.product_id, b.product_id
        FROM keyed a JOIN keyed b USING (franchise) WHERE levenshtein(a.name_key, b.name_key) <= 1
    )
),
reach(product_id, member) AS (
    SELECT product_id, product_id FROM dim_product
    UNION SELECT product_id, b FROM reach JOIN links ON a = member
)
SELECT product_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
