-- The unresolvable keys that hold at least a hundredth of the orphaned sales rows.
SELECT product_key, count(*) AS estimated_rows, sum(count(*)) OVER () AS orphan_rows
FROM retail_pos_weekly_raw JOIN key_products ON raw_key = product_key
WHERE product_id IS NULL
GROUP BY product_key
QUALIFY 100 * estimated_rows >= orphan_rows
