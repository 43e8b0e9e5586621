-- Clean and confounded lift per campaign and retailer.
WITH totals AS (
    SELECT campaign_id, retailer_id, baseline_method,
        count(*) FILTER (is_clean) AS clean_rows,
        count(*) FILTER (NOT is_clean) AS other_rows,
        sum(is_confirmed_promo_week) AS promo_rows,
        sum(is_oos) AS oos_rows,
        sum(lift) FILTER (is_clean) AS clean_lift,
        sum(expected_units) FILTER (is_clean AND lift IS NOT NULL) AS clean_expected,
        sum(lift) FILTER (NOT is_clean) AS other_lift,
        sum(expected_units) FILTER (NOT is_clean AND lift IS NOT NULL) AS other_expected
    FROM (
        SELECT *, lift_confidence = 'clean' AS is_clean, absolute_unit_lift AS lift
        FROM fct_marketing_lift WHERE lift_confidence IN ('clean', 'confounded')
    )
    GROUP BY ALL
)
SELECT campaign_id, retailer_id, baseline_method, clean_rows, promo_rows, oos_rows,
    RATIO(clean_lift, clean_expected) AS clean_pct_unit_lift,
    RATIO(other_lift, other_expected) AS confounded_pct_unit_lift,
    (clean_rows > 0 AND 1 = row_number() OVER (
        PARTITION BY campaign_id ORDER BY clean_rows DESC, other_rows, retailer_id
    ))::INTEGER AS is_cleanest
FROM totals
