-- Accounts whose name keys are at most two edits apart, found by comparing each with every other.
WITH keyed AS (
    SELECT *, regexp_replace(lower(retailer_name), '[^a-z0-9]', '', 'g') AS name_key
    FROM account_sales
    WHERE name_key <> ''
)
SELECT a.retailer_id AS retailer_id_a, b.retailer_id AS retailer_id_b,
    a.retailer_name AS name_a, b.retailer_name AS name_b,
    levenshtein(a.name_key, b.name_key) AS edits, a.own_sales AS sales_a, b.own_sales AS sales_b
FROM keyed a JOIN keyed b ON a.retailer_id < b.retailer_id
WHERE edits <= 2
