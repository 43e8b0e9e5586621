-- Campaigns with their products.
SELECT * EXCLUDE (raw_key, dq_product_key_is_sku, dq_orphaned_product_key), COLUMNS('^dq_')
FROM stg_campaigns LEFT JOIN key_products ON raw_key = mapped_product_key
