WITH players AS (
    SELECT * FROM scored_rosters QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY record_id DESC) = 1
),
carried AS (
    SELECT season, game_id, play_id, trim(posteam, ' ') AS posteam, play_type, down, yards_gained,
        coalesce(rusher_player_id, receiver_player_id) AS player_id
    FROM plays
)
SELECT season, game_id, play_id, posteam, play_type, down, yards_gained, kickoff_at, roof,
    posteam = home_team AS is_home, player_id, full_name, position
FROM carried
LEFT JOIN games USING (season, game_id)
LEFT JOIN players USING (season, player_id)
