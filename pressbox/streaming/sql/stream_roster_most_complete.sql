SELECT season, player_id, record_id, completeness, team, position, full_name, college, birth_date FROM kept_rosters
