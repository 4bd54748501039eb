SELECT * EXCLUDE (basis) FROM borough_summaries WHERE basis = 'first'
