-- Typed and flagged promotions.
SELECT promo_id, upper(p.retailer_id) AS retailer_id, product_key,
    AS_DATE(p.promo_start_date) AS promo_start_date,
    AS_DATE(p.promo_end_date) AS promo_end_date,
    promo_type,
    AS_NUMBER(p.expected_discount_pct) AS expected_discount_pct,
    (AS_NUMBER(p.expected_discount_pct) IS NULL)::INTEGER AS dq_null_discount_pct,
    funding_source,
    FLAG(p.retailer_id IS NOT NULL AND r.retailer_id IS NULL) AS dq_orphaned_retailer_id
FROM promo_calendar_raw p LEFT JOIN retailers_raw r ON upper(r.retailer_id) = upper(p.retailer_id)
