-- One sales row per retailer, product and Monday, without returns.
SELECT retailer_id, product_id, week_start_date, units_sold, gross_sales,
    RATIO(gross_sales, units_sold) AS average_selling_price, is_confirmed_promo_week, is_oos
FROM fct_pos_weekly
WHERE retailer_id || product_id IS NOT NULL AND isodow(week_start_date) = 1 AND units_sold >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY retailer_id, product_id, week_start_date ORDER BY units_sold, product_key_raw
)
