SELECT DISTINCT record_id, season::INT AS season, game_id, play_id,
    concat_ws(
        ',',
        if(game_id IS NOT NULL AND isfinite(play_id), NULL, 'key'),
        if(isnan(down) OR down < 1 OR down > 4, 'down', NULL),
        if(isnan(ydstogo) OR ydstogo < 0 OR ydstogo > 99, 'distance', NULL),
        if(isnan(yardline_100) OR yardline_100 < 1 OR yardline_100 > 99, 'yardline', NULL),
        CASE
            WHEN upper(trim(posteam, ' ')) <> upper(trim(defteam, ' ')) THEN NULL
            WHEN play_type IN ('pass', 'run') THEN 'teams'
        END
    ) AS reasons
FROM pbp
WHERE reasons <> ''
