-- All spend by day, and the days of the calendar that have none.
SELECT *,
    date_trunc('week', date_day - 1)::DATE AS week_start_date,
    strftime(date_day, '%W')::INTEGER AS week_of_year,
    weekofyear(date_day) AS iso_week,
    month(date_day) AS month_num,
    strftime(date_day, '%Y-%m') AS year_month,
    'Q' || quarter(date_day) AS fiscal_quarter,
    year(date_day) AS fiscal_year,
    isodow(date_day) AS day_of_week,
    coalesce(isodow(date_day) = 1, false)::INTEGER AS is_week_start
FROM (
    SELECT coalesce(d.date_day, activity_date) AS date_day,
        count(DISTINCT p.campaign_id) AS campaigns, coalesce(sum(p.spend), 0) AS spend,
        coalesce(sum(if(activity_date BETWEEN start_date AND end_date, 0, p.spend)), 0)
            AS off_flight_spend
    FROM dim_date d
    FULL JOIN standard_performance p ON activity_date = d.date_day
    LEFT JOIN stg_campaigns USING (campaign_id)
    GROUP BY 1
)
