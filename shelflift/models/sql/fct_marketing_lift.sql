-- Exposed weeks against their baselines.
SELECT * EXCLUDE (on_hand_status, baseline_id, avg_weekly_units, avg_weekly_sales),
    round(actual_units - expected_units, 2) AS absolute_unit_lift,
    ROUNDED_RATIO(actual_units - expected_units, expected_units, 4) AS pct_unit_lift,
    round(actual_sales - expected_sales, 2) AS absolute_sales_lift,
    ROUNDED_RATIO(actual_sales - expected_sales, expected_sales, 4) AS pct_sales_lift,
    CASE
        WHEN dq_orphaned_retailer_id + dq_orphaned_product_key > 0 THEN 'unresolvable'
        WHEN avg_weekly_units IS NULL THEN 'incomplete'
        WHEN is_confirmed_promo_week + is_oos > 0 THEN 'confounded'
        ELSE 'clean'
    END AS lift_confidence,
    FLAG(baseline_id IS NULL) AS dq_baseline_missing
FROM campaign_pos_weeks LEFT JOIN baseline_selection USING (retailer_id, product_id)
