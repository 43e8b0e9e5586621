-- Spend and clean lift per franchise and quarter, each counted once.
WITH report AS (
    SELECT *,
        row_number() OVER (PARTITION BY campaign_id, week_start_date) = 1 AS counts_spend,
        lift_confidence = 'clean' AND 1 = row_number() OVER (
            PARTITION BY product_id, retailer_id, week_start_date, lift_confidence
            ORDER BY absolute_sales_lift NULLS LAST
        ) AS counts_lift
    FROM rpt_marketing_effectiveness
)
SELECT *, RATIO(clean_sales_lift, spend) AS lift_per_dollar
FROM (
    SELECT franchise, year(week_start_date) AS fiscal_year,
        'Q' || quarter(week_start_date) AS fiscal_quarter,
        count(DISTINCT campaign_id) AS campaigns, count(DISTINCT product_id) AS products,
        sum(weekly_spend) FILTER (counts_spend) AS spend,
        sum(weekly_revenue_attributed) FILTER (counts_spend) AS revenue_attributed,
        sum(absolute_sales_lift) FILTER (counts_lift) AS clean_sales_lift
    FROM report
    GROUP BY ALL
)
