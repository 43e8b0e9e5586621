-- Runs of at least two weeks without a report.
WITH reports AS (
    SELECT upper(retailer_id) AS retailer_id,
        date_trunc('week', AS_DATE(week_start_date))::DATE AS week,
        count(DISTINCT product_key) AS products_before
    FROM retail_pos_weekly_raw s
    WHERE s.retailer_id IS NOT NULL AND AS_DATE(week_start_date) IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, lead(week) OVER (PARTITION BY retailer_id ORDER BY week) AS next_week,
        max(week) OVER () AS horizon
    FROM reports
)
SELECT retailer_id, week + 7 AS first_dark_week, coalesce(next_week - 7, horizon) AS last_dark_week,
    (last_dark_week - week) // 7 AS dark_weeks, products_before,
    FLAG(next_week IS NULL) AS is_ongoing
FROM gaps
WHERE dark_weeks >= 2
