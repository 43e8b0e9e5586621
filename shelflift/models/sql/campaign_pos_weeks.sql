-- Sales rows, returns aside, once for each campaign that ran for their product in their week.
SELECT campaign_id, product_id, retailer_id, week_start_date,
    start_date AS campaign_start_date, end_date AS campaign_end_date,
    platform, funnel_stage, campaign_type, units_sold AS actual_units, gross_sales AS actual_sales,
    is_confirmed_promo_week, is_oos, is_low_stock, promo_type, expected_discount_pct,
    on_hand_status, dq_orphaned_retailer_id, sales.dq_orphaned_product_key
FROM fct_pos_weekly sales JOIN dim_campaign USING (product_id)
WHERE is_return_adjustment = 0 AND week_start_date BETWEEN start_date AND end_date
