-- Each campaign's return under each attribution window, against the standard one.
WITH totals AS (
    SELECT campaign_id, attribution_window, count(DISTINCT activity_date) AS active_days,
        sum(COLUMNS('^(spend|conversions|revenue_attributed)$'))
    FROM stg_marketing_performance
    WHERE spend IS NOT NULL
    GROUP BY ALL
),
rated AS (SELECT *, RATIO(revenue_attributed, spend) AS roas FROM totals)
SELECT own.*, standard.roas AS standard_roas, RATIO(own.roas, standard.roas) AS roas_vs_standard
FROM rated own
LEFT JOIN rated standard
    ON standard.campaign_id = own.campaign_id AND standard.attribution_window = '7d_click'
