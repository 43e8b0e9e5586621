-- Runs of consecutive out-of-stock weeks.
WITH weeks AS (
    SELECT *, week_start_date - 7 * (row_number() OVER (
        PARTITION BY retailer_id, product_id ORDER BY week_start_date
    ))::INTEGER AS spell
    FROM pos_weekly_demand WHERE is_oos = 1
),
affected AS (
    SELECT retailer_id, product_id, spell, count(DISTINCT campaign_id) AS campaigns
    FROM weeks JOIN dim_campaign USING (product_id)
    WHERE week_start_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT retailer_id, product_id, min(week_start_date) AS first_week,
    max(week_start_date) AS last_week, count(*) AS weeks, sum(w.units_sold) AS units_sold,
    sum(if(expected_units < w.units_sold, 0, expected_units - w.units_sold)) AS lost_units,
    coalesce(max(campaigns), 0) AS campaigns_affected
FROM weeks w
LEFT JOIN baseline_selection USING (retailer_id, product_id)
LEFT JOIN affected USING (retailer_id, product_id, spell)
GROUP BY retailer_id, product_id, spell
