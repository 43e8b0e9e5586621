-- Typed and flagged baselines.
SELECT * EXCLUDE (row_order) FROM numbered_baselines
