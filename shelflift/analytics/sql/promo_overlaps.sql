-- Pairs of promotions with days in common.
SELECT *,
    (overlap_end - overlap_start + 1 + (isodow(overlap_start) + 5) % 7) // 7 AS shared_weeks
FROM (
    SELECT DISTINCT retailer_id, product_key, a.promo_id AS promo_id_a, b.promo_id AS promo_id_b,
        greatest(a.promo_start_date, b.promo_start_date) AS overlap_start,
        least(a.promo_end_date, b.promo_end_date) AS overlap_end
    FROM stg_promo_calendar a JOIN stg_promo_calendar b USING (retailer_id, product_key)
    WHERE a.dq_orphaned_retailer_id = 0 AND a.promo_id < b.promo_id
        AND a.promo_start_date <= a.promo_end_date AND b.promo_start_date <= b.promo_end_date
)
WHERE overlap_start <= overlap_end
