SELECT season, game_id, play_id, record_id, week, qtr, down, ydstogo, yardline_100, posteam, defteam,
    play_type, yards_gained
FROM plays
