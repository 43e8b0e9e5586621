-- Control totals of spend, events and sales through the layers.
WITH totals(model, layer, measure, row_count, known_rows, total) AS (
    SELECT 'stg_marketing_performance', 'staging', 'spend', count(*), count(x), sum(x)
    FROM (SELECT spend AS x FROM stg_marketing_performance)
    UNION ALL SELECT 'fct_marketing_performance', 'marts', 'spend', count(*), count(x), sum(x)
    FROM (SELECT spend AS x FROM fct_marketing_performance)
    UNION ALL SELECT 'stg_funnel_events', 'staging', 'event_count', count(*), count(x), sum(x)
    FROM (SELECT event_count::DECIMAL(19, 6) AS x FROM stg_funnel_events)
    UNION ALL
    SELECT 'int_funnel_event_mapping', 'intermediate', 'event_count', count(*), count(x), sum(x)
    FROM (SELECT event_count::DECIMAL(19, 6) AS x FROM int_funnel_event_mapping)
    UNION ALL SELECT 'fct_funnel_performance', 'marts', 'event_count', count(*), count(x), sum(x)
    FROM (SELECT event_count::DECIMAL(19, 6) AS x FROM fct_funnel_performance)
    UNION ALL SELECT 'stg_pos_weekly', 'staging', 'gross_sales', count(*), count(x), sum(x)
    FROM (SELECT gross_sales AS x FROM stg_pos_weekly)
    UNION ALL SELECT 'fct_pos_weekly', 'marts', 'gross_sales', count(*), count(x), sum(x)
    FROM (SELECT gross_sales AS x FROM fct_pos_weekly)
    UNION ALL SELECT 'fct_marketing_lift', 'marts', 'actual_sales', count(*), count(x), sum(x)
    FROM (SELECT actual_sales AS x FROM fct_marketing_lift)
    UNION ALL
    SELECT 'rpt_marketing_effectiveness', 'reporting', 'actual_sales', count(*), count(x), sum(x)
    FROM (SELECT actual_sales AS x FROM rpt_marketing_effectiveness)
)
SELECT model, layer, measure, row_count, row_count - known_rows AS null_rows, total FROM totals
