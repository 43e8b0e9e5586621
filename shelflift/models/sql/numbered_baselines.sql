-- Typed and flagged baselines, with the position of each raw row in row order.
SELECT b.* REPLACE (
        upper(b.retailer_id) AS retailer_id,
        AS_DATE(b.baseline_period_start) AS baseline_period_start,
        AS_DATE(b.baseline_period_end) AS baseline_period_end,
        AS_NUMBER(b.avg_weekly_units) AS avg_weekly_units,
        AS_NUMBER(b.avg_weekly_sales) AS avg_weekly_sales,
        coalesce(AS_NUMBER(b.seasonality_index), 1) AS seasonality_index
    ),
    (starts_with(upper(product_key), 'SKU-') IS TRUE)::INTEGER AS dq_product_key_is_sku,
    (AS_NUMBER(b.avg_weekly_units) IS NULL)::INTEGER AS dq_null_avg_units,
    (AS_NUMBER(b.avg_weekly_sales) IS NULL)::INTEGER AS dq_null_avg_sales,
    (count(*) OVER variant > 1)::INTEGER AS dq_duplicate_baseline,
    (b.retailer_id || product_key IS NOT NULL
        AND count(DISTINCT baseline_method) OVER listing > 1)::INTEGER
        AS has_multiple_baseline_methods,
    rank() OVER (ORDER BY baseline_id, b.retailer_id NULLS FIRST, product_key NULLS FIRST)
        AS row_order
FROM pos_baseline_history_raw b
WINDOW variant AS (PARTITION BY b.retailer_id, product_key, baseline_method),
    listing AS (PARTITION BY upper(b.retailer_id), product_key)
