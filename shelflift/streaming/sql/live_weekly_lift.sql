-- Lift per campaign and week.
SELECT campaign_id, week_start_date, count(*) AS lift_rows,
    count(*) FILTER (lift_confidence = 'clean') AS clean_rows,
    count(*) FILTER (lift_confidence = 'confounded') AS confounded_rows,
    sum(absolute_unit_lift) FILTER (lift_confidence = 'clean') AS clean_unit_lift,
    sum(absolute_sales_lift) FILTER (lift_confidence = 'clean') AS clean_sales_lift
FROM fct_marketing_lift
GROUP BY ALL
