-- Mapped events with their campaign's product.
SELECT e.*, product_id FROM int_funnel_event_mapping e LEFT JOIN dim_campaign USING (campaign_id)
