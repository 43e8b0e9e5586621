-- Spikes and diverging prices under the default limits. Wide decimals keep the medians exact.
WITH priced AS (
    SELECT retailer_id, product_id, week_start_date, units_sold::DECIMAL(30, 8) AS units,
        ROUNDED_RATIO(gross_sales, units_sold, 2)::DECIMAL(24, 2)::DECIMAL(30, 8) AS price
    FROM pos_weekly_demand
),
middles AS (
    SELECT retailer_id, product_id,
        (quantile_disc(units, 0.5) - quantile_disc(-units, 0.5)) * 0.5 AS typical_units,
        (quantile_disc(price, 0.5) - quantile_disc(-price, 0.5)) * 0.5 AS typical_price
    FROM priced GROUP BY ALL HAVING count(*) >= 8
),
judged AS (SELECT *, abs(units - typical_units) AS distance FROM priced NATURAL JOIN middles),
spreads AS (
    SELECT retailer_id, product_id,
        (quantile_disc(distance, 0.5) - quantile_disc(-distance, 0.5)) * 0.5 AS spread
    FROM judged GROUP BY ALL
)
SELECT retailer_id, product_id, week_start_date, 'unit_spike' AS anomaly, units AS observed,
    typical_units AS typical
FROM judged NATURAL JOIN spreads
WHERE units - typical_units > 10 * greatest(spread, 1)
UNION ALL
SELECT retailer_id, product_id, week_start_date, 'price_divergence', price, typical_price
FROM judged
WHERE typical_price > 0 AND (price > 3 * typical_price OR 3 * price < typical_price)
