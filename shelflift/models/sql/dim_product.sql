-- The best row of each product, standardized.
WITH best AS (
    SELECT *, replace(launch_date, '/', '-') AS hyphenated,
        count(*) OVER (PARTITION BY product_id) AS copies
    FROM products_raw
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY (sku = upper(sku)) IS NOT TRUE,
            (length(launch_date) = 10 AND NOT contains(launch_date, '/')) IS NOT TRUE,
            sku NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, franchise NULLS FIRST,
            product_status NULLS FIRST, launch_date NULLS FIRST, age_grade NULLS FIRST
    )
)
SELECT best.* EXCLUDE (hyphenated, copies) REPLACE (
        upper(sku) AS sku,
        if(lower(category) IN ('creative', 'creativity'), 'Creative', category) AS category,
        coalesce(target, product_status) AS product_status,
        AS_DATE(hyphenated) AS launch_date,
        nullif(age_grade, 'N/A') AS age_grade
    ),
    FLAG(best.launch_date = 'bad-date') AS dq_invalid_launch_date,
    FLAG(copies > 1) AS dq_was_duplicate
FROM best LEFT JOIN spelling_targets ON field = 'product_status' AND spelling = product_status
