-- The chosen baseline of each retailer and product, under each preferred method.
SELECT preferred_method, retailer_id, product_id, baseline_id, baseline_method,
    avg_weekly_units, avg_weekly_sales, seasonality_index,
    round(avg_weekly_units * seasonality_index, 2) AS expected_units,
    round(avg_weekly_sales * seasonality_index, 2) AS expected_sales,
    dq_null_avg_units, has_multiple_baseline_methods
FROM (
    SELECT *,
        unnest(['prior_8_weeks', 'prior_12_weeks', 'same_period_last_year', 'manual_override'])
            AS preferred_method
    FROM numbered_baselines JOIN key_products ON raw_key = product_key
    WHERE product_id IS NOT NULL AND dq_duplicate_baseline = 0
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY preferred_method, retailer_id, product_id
    ORDER BY baseline_method IS DISTINCT FROM preferred_method, avg_weekly_units IS NULL,
        baseline_method NULLS FIRST, row_order
)
