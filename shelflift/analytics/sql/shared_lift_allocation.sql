-- Clean lift shared evenly among the campaigns that claim it.
WITH cells AS (
    SELECT min(absolute_unit_lift) AS lift, list(DISTINCT campaign_id) AS claimants
    FROM fct_marketing_lift
    WHERE lift_confidence = 'clean' AND absolute_unit_lift IS NOT NULL
    GROUP BY product_id, retailer_id, week_start_date
)
SELECT campaign_id, count(*) AS cells, count(*) FILTER (len(claimants) > 1) AS shared_cells,
    sum(lift) AS claimed_unit_lift, sum(lift::DOUBLE / len(claimants)) AS allocated_unit_lift
FROM (SELECT *, unnest(claimants) AS campaign_id FROM cells)
GROUP BY ALL
