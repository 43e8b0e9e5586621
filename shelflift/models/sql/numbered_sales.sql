-- Staged sales with their product, and a number to tell equal rows apart.
SELECT * EXCLUDE (raw_key), row_number() OVER () AS sales_row
FROM stg_pos_weekly LEFT JOIN key_products ON raw_key = product_key
