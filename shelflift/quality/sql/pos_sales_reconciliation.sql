-- The outcome of every raw sales row, per retailer.
SELECT retailer AS retailer_id,
    CASE
        WHEN copy_number > 1 THEN 'discarded_duplicate'
        WHEN units < 0 AND sales > 0 THEN 'return_sign_mismatch'
        WHEN units < 0 THEN 'return'
        WHEN product_id IS NULL THEN 'unresolved_product'
        WHEN units IS NULL OR week IS NULL THEN 'unreadable'
        ELSE 'usable'
    END AS outcome,
    count(*) AS row_count, sum(units) AS units_sold, sum(sales) AS gross_sales
FROM ranked_sales LEFT JOIN key_products ON raw_key = product_key
GROUP BY ALL
