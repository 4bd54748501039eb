SELECT * EXCLUDE (basis) FROM monthly_summaries WHERE basis = 'first'
