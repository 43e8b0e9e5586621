-- Faulty raw sales rows per day of arrival, under the default alert share.
SELECT loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (is_unknown_product) AS orphaned_product_rows,
    count(*) FILTER (is_unknown_retailer) AS orphaned_retailer_rows,
    count(*) FILTER (is_mismatch) AS sign_mismatch_rows,
    count(*) FILTER (is_unreadable) AS unreadable_rows,
    count(*) FILTER (is_unknown_product OR is_unknown_retailer OR is_mismatch OR is_unreadable)
        AS faulty_rows,
    FLAG(10 * faulty_rows > row_count) AS is_alert
FROM (
    SELECT *, units < 0 AND sales > 0 AS is_mismatch,
        retailer || product_key || week || units || sales IS NULL AS is_unreadable
    FROM ranked_sales
)
GROUP BY load_date
