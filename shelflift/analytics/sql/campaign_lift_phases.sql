-- Percent lift in the eight weeks before each flight, during it, and in the eight weeks after.
WITH weeks AS (
    SELECT campaign_id, units_sold AS units, expected_units AS expected,
        NOT is_advertised AND start_date - week_start_date BETWEEN 1 AND 56 AS is_before,
        week_start_date BETWEEN start_date AND end_date AS is_during,
        NOT is_advertised AND week_start_date - end_date BETWEEN 1 AND 56 AS is_after
    FROM undisturbed_weeks
    JOIN baseline_selection USING (retailer_id, product_id)
    JOIN dim_campaign USING (product_id)
    WHERE expected_units > 0 AND duration_days >= 0
)
SELECT campaign_id,
    count(*) FILTER (is_before) AS rows_before,
    sum(units) FILTER (is_before) / sum(expected) FILTER (is_before) - 1 AS lift_before,
    count(*) FILTER (is_during) AS rows_during,
    sum(units) FILTER (is_during) / sum(expected) FILTER (is_during) - 1 AS lift_during,
    count(*) FILTER (is_after) AS rows_after,
    sum(units) FILTER (is_after) / sum(expected) FILTER (is_after) - 1 AS lift_after,
    lift_during - lift_before AS net_lift
FROM weeks
WHERE is_before OR is_during OR is_after
GROUP BY campaign_id
