-- Every retail account with its staged sales.
SELECT retailer_id, retailer_name, sum(gross_sales) AS own_sales
FROM dim_retailer LEFT JOIN stg_pos_weekly USING (retailer_id)
GROUP BY ALL
