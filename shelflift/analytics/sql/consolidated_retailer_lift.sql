-- Lift per campaign, surviving account and confidence class.
SELECT t.* EXCLUDE (expected_sales), r.retailer_name,
    RATIO(unit_lift, expected_units) AS pct_unit_lift,
    RATIO(sales_lift, expected_sales) AS pct_sales_lift
FROM (
    SELECT campaign_id, coalesce(c.surviving_retailer_id, l.retailer_id) AS surviving_retailer_id,
        lift_confidence, count(DISTINCT l.retailer_id) AS accounts, count(*) AS lift_rows,
        if(count(DISTINCT baseline_method) > 1, 'mixed', min(baseline_method)) AS baseline_method,
        sum(actual_units) FILTER (absolute_unit_lift IS NOT NULL) AS actual_units,
        sum(expected_units) FILTER (absolute_unit_lift IS NOT NULL) AS expected_units,
        sum(absolute_unit_lift) AS unit_lift,
        sum(absolute_sales_lift) AS sales_lift,
        sum(expected_sales) FILTER (absolute_sales_lift IS NOT NULL) AS expected_sales
    FROM fct_marketing_lift l LEFT JOIN retailer_consolidation c USING (retailer_id)
    GROUP BY 1, 2, 3
) t
LEFT JOIN dim_retailer r ON r.retailer_id = surviving_retailer_id
