SELECT * EXCLUDE (basis) FROM facts WHERE basis = 'first'
