SELECT season, game_id, play_id, qtr, game_seconds_remaining, trim(posteam, ' ') AS posteam,
    total_home_score, total_away_score, max(received_at) OVER (PARTITION BY season, game_id) AS updated_at
FROM typed_plays
WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY play_id DESC, record_id DESC) = 1
