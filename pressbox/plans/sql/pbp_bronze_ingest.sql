SELECT * REPLACE (season::INT AS season)
FROM pbp
WHERE season NOT IN (SELECT season FROM pbp WHERE game_id IS NULL OR play_id IS NULL)
