-- Groups of accounts joined by approved suggestions, with their sales.
WITH RECURSIVE confirmed AS (
    SELECT a.retailer_id AS a, b.retailer_id AS b
    FROM stg_ai_taxonomy_suggestions
    JOIN account_sales a ON a.retailer_name = raw_value
    JOIN account_sales b ON b.retailer_name = suggested_canonical_value
    WHERE source_field = 'retailer_name' AND is_approved = 1
),
links AS (SELECT unnest([a, b]) AS a, unnest([confirmed.b, confirmed.a]) AS b FROM confirmed),
reach(retailer_id, member) AS (
    SELECT retailer_id, retailer_id FROM account_sales
    UNION SELECT retailer_id, b FROM reach JOIN links ON a = member
)
SELECT own.retailer_id, min(member) AS surviving_retailer_id, count(*) AS group_size,
    own.own_sales, sum(other.own_sales) AS group_sales
FROM reach
JOIN account_sales own USING (retailer_id)
JOIN account_sales other ON other.retailer_id = member
GROUP BY ALL
