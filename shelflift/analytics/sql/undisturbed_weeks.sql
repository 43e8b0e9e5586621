-- Demand weeks without a promotion or stock-out, and whether any campaign ran in them.
SELECT *, EXISTS (
    FROM dim_campaign c
    WHERE c.product_id = d.product_id AND week_start_date BETWEEN start_date AND end_date
) AS is_advertised
FROM pos_weekly_demand d
WHERE is_confirmed_promo_week + is_oos = 0
