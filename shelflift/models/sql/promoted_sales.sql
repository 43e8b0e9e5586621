-- Each pair of a sales row and a calendar row that covers it.
SELECT sales_row, promo_id, promo_type, expected_discount_pct, funding_source
FROM numbered_sales JOIN stg_promo_calendar p USING (retailer_id, product_key)
WHERE p.dq_orphaned_retailer_id = 0 AND week_start_date BETWEEN promo_start_date AND promo_end_date
