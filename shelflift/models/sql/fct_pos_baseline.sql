-- Baselines with their products.
SELECT * EXCLUDE (raw_key, product_key, dq_null_avg_sales),
    product_key AS product_key_raw,
    FLAG(baseline_method = 'prior_8_weeks') AS is_preferred_method
FROM stg_pos_baseline LEFT JOIN key_products ON raw_key = product_key
