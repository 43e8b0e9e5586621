-- The performance rows that may be added up, under the default attribution window.
SELECT * FROM stg_marketing_performance WHERE attribution_window = '7d_click' AND dq_null_spend = 0
