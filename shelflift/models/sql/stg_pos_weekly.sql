-- The most conservative row of each reported week, typed, standardized and flagged.
SELECT pos_id, retailer AS retailer_id, product_key, week AS week_start_date,
    units AS units_sold, sales AS gross_sales,
    AS_WHOLE(s.inventory_units) AS inventory_units,
    AS_NUMBER(s.regular_price) AS regular_price,
    AS_NUMBER(s.promo_price) AS promo_price,
    MAP {'Y': 1, 'YES': 1, '1': 1, 'N': 0, 'NO': 0, '0': 0}[upper(promo_flag)] AS is_promo_week,
    coalesce(a.target, 'unknown') AS on_hand_status, s.on_hand_status AS on_hand_status_raw,
    FLAG(a.target = 'out_of_stock') AS is_oos,
    FLAG(a.target = 'low_stock') AS is_low_stock,
    coalesce(b.target, s.region) AS region,
    coalesce(c.target, s.country) AS country,
    FLAG(units < 0) AS is_return_adjustment,
    (starts_with(upper(product_key), 'SKU-') IS TRUE)::INTEGER AS dq_product_key_is_sku,
    FLAG(is_unknown_product) AS dq_orphaned_product_key,
    FLAG(is_unknown_retailer) AS dq_orphaned_retailer_id,
    FLAG(units < 0 AND sales > 0) AS dq_units_sales_sign_mismatch,
    FLAG(copies > 1) AS dq_duplicate_grain
FROM ranked_sales s
LEFT JOIN spelling_targets a ON a.field = 'on_hand_status' AND a.spelling = s.on_hand_status
LEFT JOIN spelling_targets b ON b.field = 'region' AND b.spelling = s.region
LEFT JOIN spelling_targets c ON c.field = 'country' AND c.spelling = s.country
WHERE copy_number = 1
