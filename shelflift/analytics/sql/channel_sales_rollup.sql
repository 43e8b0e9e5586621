-- Demand by month, channel and category, at four levels.
SELECT * EXCLUDE (priced_units), RATIO(gross_sales, priced_units) AS average_selling_price
FROM (
    SELECT MAP {0: 'category', 1: 'channel', 3: 'month', 7: 'total'}[
            grouping(year_month, channel, category)::INTEGER
        ] AS level,
        year_month, channel, category,
        count(DISTINCT retailer_id) AS retailers, count(DISTINCT product_id) AS products,
        sum(d.units_sold) AS units_sold, sum(d.gross_sales) AS gross_sales,
        sum(d.units_sold) FILTER (d.gross_sales IS NOT NULL) AS priced_units,
        avg(is_oos) AS oos_share
    FROM (SELECT *, strftime(week_start_date, '%Y-%m') AS year_month FROM pos_weekly_demand) d
    LEFT JOIN dim_retailer USING (retailer_id)
    LEFT JOIN dim_product USING (product_id)
    GROUP BY ROLLUP (year_month, channel, category)
    HAVING count(*) > 0
)
