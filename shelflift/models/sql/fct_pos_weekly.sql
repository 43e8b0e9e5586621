-- Sales rows, once for each promotion that covers them.
SELECT * EXCLUDE (sales_row, promo_id, product_key, on_hand_status_raw),
    product_key AS product_key_raw,
    FLAG(promo_id IS NOT NULL OR is_promo_week = 1) AS is_confirmed_promo_week
FROM numbered_sales LEFT JOIN promoted_sales USING (sales_row)
