SELECT if(game_id IS NULL OR play_id IS NULL, 'quarantine', 'bronze') AS destination,
    record_id, season::INT AS season, game_id, play_id, received_at
FROM pbp
