-- The chosen baselines under the default method.
SELECT * EXCLUDE (preferred_method) FROM baseline_choices WHERE preferred_method = 'prior_8_weeks'
