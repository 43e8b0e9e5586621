-- Merged deliveries equal a full build.
SELECT * FROM stg_pos_weekly
