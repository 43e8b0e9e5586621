-- The live weekly spend equals the batch result.
SELECT * FROM weekly_campaign_spend
