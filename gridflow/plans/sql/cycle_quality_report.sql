SELECT * EXCLUDE (origin) FROM cycle_quality WHERE origin = 'stored'
