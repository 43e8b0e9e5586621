-- The miss of each baseline method in quiet weeks.
WITH supplied AS (
    SELECT retailer_id, product_id, baseline_method,
        min(round(avg_weekly_units * seasonality_index, 2)) AS expected
    FROM fct_pos_baseline WHERE dq_duplicate_baseline = 0 GROUP BY ALL
)
SELECT baseline_method, count(DISTINCT (retailer_id, product_id)) AS listings,
    count(*) AS quiet_weeks,
    sum(units_sold) / sum(expected) - 1 AS bias,
    sum(abs(units_sold - expected)) / sum(expected) AS error
FROM undisturbed_weeks JOIN supplied USING (retailer_id, product_id)
WHERE NOT is_advertised AND expected > 0
GROUP BY ALL
