-- Lift per campaign and confidence class.
SELECT * EXCLUDE (expected_sales),
    RATIO(unit_lift, expected_units) AS pct_unit_lift,
    RATIO(sales_lift, expected_sales) AS pct_sales_lift
FROM (
    SELECT campaign_id, lift_confidence, count(*) AS lift_rows,
        count(DISTINCT retailer_id) AS retailers,
        sum(actual_units) FILTER (absolute_unit_lift IS NOT NULL) AS actual_units,
        sum(expected_units) FILTER (absolute_unit_lift IS NOT NULL) AS expected_units,
        sum(absolute_unit_lift) AS unit_lift,
        sum(absolute_sales_lift) AS sales_lift,
        sum(expected_sales) FILTER (absolute_sales_lift IS NOT NULL) AS expected_sales
    FROM fct_marketing_lift
    GROUP BY ALL
)
