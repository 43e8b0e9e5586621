-- Sales during each promotion against the baseline.
WITH weeks AS (
    SELECT promo_id, is_oos, units_sold AS units, expected_units AS expected,
        EXISTS (
            FROM dim_campaign c
            WHERE c.product_id = s.product_id AND week_start_date BETWEEN start_date AND end_date
        ) AS is_advertised
    FROM (SELECT DISTINCT promo_id, sales_row FROM promoted_sales)
    JOIN numbered_sales s USING (sales_row)
    LEFT JOIN baseline_selection USING (retailer_id, product_id)
    WHERE units_sold >= 0
)
SELECT *, RATIO(unit_lift, expected_units) AS pct_unit_lift
FROM (
    SELECT promo_id, count(*) AS sales_rows, sum(is_oos) AS oos_rows,
        count(*) FILTER (is_advertised) AS campaign_rows, sum(units) AS units_sold,
        sum(expected) AS expected_units, sum(units - expected) AS unit_lift
    FROM weeks
    GROUP BY ALL
)
