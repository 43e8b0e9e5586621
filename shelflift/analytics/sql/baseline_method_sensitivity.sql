-- Clean lift per campaign under each preferred baseline method.
SELECT *, RATIO(unit_lift, expected_units) AS pct_unit_lift
FROM (
    SELECT campaign_id, preferred_method, count(*) AS clean_rows,
        count(*) FILTER (baseline_method = preferred_method) AS rows_on_preferred,
        sum(b.expected_units) AS expected_units,
        sum(round(actual_units - b.expected_units, 2)) AS unit_lift
    FROM campaign_pos_weeks JOIN baseline_choices b USING (retailer_id, product_id)
    WHERE dq_orphaned_retailer_id + dq_orphaned_product_key + is_confirmed_promo_week + is_oos = 0
        AND actual_units - b.expected_units IS NOT NULL
    GROUP BY ALL
)
