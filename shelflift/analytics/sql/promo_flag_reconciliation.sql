-- Each retailer's promotion flags against the calendar.
SELECT *, RATIO(flag_and_calendar, flag_and_calendar + flag_only + calendar_only) AS agreement
FROM (
    SELECT retailer_id, count(*) AS sales_rows,
        count(*) FILTER (is_promo_week = 1 AND is_covered) AS flag_and_calendar,
        count(*) FILTER (is_promo_week = 1 AND NOT is_covered) AS flag_only,
        count(*) FILTER (is_promo_week = 0 AND is_covered) AS calendar_only,
        count(*) FILTER (is_promo_week = 0 AND NOT is_covered) AS neither,
        count(*) FILTER (is_promo_week IS NULL) AS flag_unknown
    FROM (
        SELECT *, sales_row IN (SELECT sales_row FROM promoted_sales) AS is_covered
        FROM numbered_sales
    )
    GROUP BY ALL
)
