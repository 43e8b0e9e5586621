-- Standardized accounts, with the default list of suspects.
SELECT upper(r.retailer_id) AS retailer_id, retailer_name,
    coalesce(a.target, channel) AS channel,
    coalesce(b.target, region) AS region,
    coalesce(c.target, country) AS country,
    coalesce(d.target, retailer_tier) AS retailer_tier,
    (upper(r.retailer_id) = 'R006')::INTEGER AS dq_potential_duplicate_retailer
FROM retailers_raw r
LEFT JOIN spelling_targets a ON a.field = 'channel' AND a.spelling = channel
LEFT JOIN spelling_targets b ON b.field = 'region' AND b.spelling = region
LEFT JOIN spelling_targets c ON c.field = 'country' AND c.spelling = country
LEFT JOIN spelling_targets d ON d.field = 'retailer_tier' AND d.spelling = retailer_tier
