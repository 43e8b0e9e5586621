-- Names in the sales feed that differ from the master.
SELECT upper(m.retailer_id) AS retailer_id, s.retailer_name AS pos_name,
    m.retailer_name AS master_name, count(*) AS row_count,
    min(AS_DATE(week_start_date)) AS first_week, max(AS_DATE(week_start_date)) AS last_week,
    ((replace(lower(s.retailer_name), ' ', '') = replace(lower(m.retailer_name), ' ', ''))
        IS TRUE)::INTEGER AS is_cosmetic
FROM retail_pos_weekly_raw s JOIN retailers_raw m ON upper(m.retailer_id) = upper(s.retailer_id)
WHERE s.retailer_name IS NOT NULL AND s.retailer_name IS DISTINCT FROM m.retailer_name
GROUP BY ALL
