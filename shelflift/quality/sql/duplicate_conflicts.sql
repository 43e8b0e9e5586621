-- Groups of repeated raw records and their values.
WITH records(source_table, key_1, key_2, key_3, value, is_kept) AS (
    SELECT 'retail_pos_weekly_raw', retailer, product_key, week_start_date, units, copy_number = 1
    FROM ranked_sales
    UNION ALL
    SELECT 'marketing_performance_raw', performance_id, NULL, NULL, AS_NUMBER(spend),
        copy_number = 1
    FROM ranked_performance
    UNION ALL
    SELECT 'pos_baseline_history_raw', retailer_id, product_key, baseline_method,
        AS_NUMBER(avg_weekly_units), false
    FROM pos_baseline_history_raw
)
SELECT source_table, key_1, key_2, key_3, count(*) AS copies,
    min(value) AS min_value, max(value) AS max_value,
    (count(DISTINCT coalesce(value::VARCHAR, 'none')) > 1)::INTEGER AS is_conflict,
    max(value) FILTER (is_kept) AS kept_value
FROM records
GROUP BY ALL
HAVING count(*) > 1
