-- Every product key in use, and the product that it stands for.
WITH matches AS (
    SELECT raw_key,
        (SELECT min(product_id) FROM dim_product WHERE product_id = raw_key) AS by_id,
        (SELECT min(product_id) FROM dim_product WHERE sku = upper(raw_key)) AS by_sku
    FROM (
        SELECT product_key FROM retail_pos_weekly_raw
        UNION SELECT product_key FROM pos_baseline_history_raw
        UNION SELECT mapped_product_key FROM marketing_campaigns_raw
    ) used(raw_key)
)
SELECT raw_key, coalesce(by_id, by_sku) AS resolved_product_id,
    if(by_id IS NOT NULL, 'product_id_match', if(by_sku IS NOT NULL, 'sku_match', 'unresolvable'))
        AS resolution_method,
    FLAG(resolved_product_id IS NOT NULL) AS is_resolvable
FROM matches
