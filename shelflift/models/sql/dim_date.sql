-- One row per day of the default calendar.
SELECT date_day,
    date_trunc('week', date_day - 1)::DATE AS week_start_date,
    strftime(date_day, '%W')::INTEGER AS week_of_year,
    weekofyear(date_day) AS iso_week,
    month(date_day) AS month_num,
    strftime(date_day, '%Y-%m') AS year_month,
    'Q' || quarter(date_day) AS fiscal_quarter,
    year(date_day) AS fiscal_year,
    isodow(date_day) AS day_of_week,
    (isodow(date_day) = 1)::INTEGER AS is_week_start
FROM (SELECT DATE '2021-01-01' + range::INTEGER AS date_day FROM range(1461))
