-- Raw sales rows with their keys checked, numbered within their week; staging keeps number 1.
WITH known AS (SELECT unnest([product_id, upper(sku)]) AS form FROM products_raw),
typed AS (
    SELECT *, upper(retailer_id) AS retailer, AS_DATE(week_start_date) AS week,
        AS_NUMBER(units_sold) AS units, AS_NUMBER(gross_sales) AS sales
    FROM retail_pos_weekly_raw
)
SELECT *,
    product_key IS NOT NULL AND NOT EXISTS (FROM known WHERE form = product_key)
        AS is_unknown_product,
    retailer IS NOT NULL
        AND NOT EXISTS (FROM retailers_raw r WHERE upper(r.retailer_id) = retailer)
        AS is_unknown_retailer,
    count(*) OVER (PARTITION BY retailer, product_key, week_start_date) AS copies,
    row_number() OVER (
        PARTITION BY retailer, product_key, week_start_date
        ORDER BY units NULLS FIRST, pos_id, retailer_id, retailer_name NULLS FIRST,
            units_sold NULLS FIRST, gross_sales NULLS FIRST, inventory_units NULLS FIRST,
            regular_price NULLS FIRST, promo_price NULLS FIRST, promo_flag NULLS FIRST,
            on_hand_status NULLS FIRST, region NULLS FIRST, country NULLS FIRST, loaded_at
    ) AS copy_number
FROM typed
