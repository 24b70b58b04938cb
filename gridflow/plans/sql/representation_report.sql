SELECT * EXCLUDE (origin) FROM representation WHERE origin = 'stored'
