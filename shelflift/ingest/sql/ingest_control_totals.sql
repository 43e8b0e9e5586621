-- Control totals of the raw sales per month of arrival.
SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS row_count,
    count(DISTINCT nullif(pos_id, '')) AS distinct_ids,
    count(*) - count(AS_NUMBER(s.units_sold)) AS unreadable_units,
    sum(AS_NUMBER(s.units_sold)) AS units_sold, sum(AS_NUMBER(s.gross_sales)) AS gross_sales
FROM retail_pos_weekly_raw s
GROUP BY ALL
