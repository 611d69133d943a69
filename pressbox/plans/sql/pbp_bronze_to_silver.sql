SELECT * EXCLUDE (dataset) FROM season_outcomes WHERE dataset = 'pbp'
