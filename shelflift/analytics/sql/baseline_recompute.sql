-- Mean demand before each campaign, beside the supplied baseline.
WITH campaigns AS (
    SELECT *,
        unnest(['prior_8_weeks', 'prior_12_weeks', 'same_period_last_year']) AS baseline_method
    FROM dim_campaign
),
recomputed AS (
    SELECT campaign_id, retailer_id, baseline_method, product_id, count(*) AS weeks_used,
        avg(units_sold) AS avg_weekly_units, avg(gross_sales) AS avg_weekly_sales
    FROM campaigns JOIN pos_weekly_demand USING (product_id)
    WHERE CASE baseline_method
        WHEN 'prior_8_weeks' THEN start_date - week_start_date BETWEEN 1 AND 56
        WHEN 'prior_12_weeks' THEN start_date - week_start_date BETWEEN 1 AND 84
        ELSE week_start_date + 364 BETWEEN start_date AND end_date
    END
    GROUP BY ALL
),
supplied AS (
    SELECT retailer_id, product_id, baseline_method, min(avg_weekly_units) AS supplied_units
    FROM fct_pos_baseline WHERE dq_duplicate_baseline = 0 GROUP BY ALL
)
SELECT *, RATIO(supplied_units, avg_weekly_units) AS supplied_ratio
FROM recomputed LEFT JOIN supplied USING (retailer_id, product_id, baseline_method)
