SELECT season, column_name,
    count(*) FILTER (oldest IS NULL) AS filled,
    count(*) FILTER (newest IS NULL) AS emptied,
    count(*) FILTER (oldest <> newest) AS altered
FROM (
    SELECT season, column_name, arg_min_null(cell, record_id) AS oldest, arg_max_null(cell, record_id) AS newest
    FROM (
        SELECT season, game_id, play_id, record_id,
            COLUMNS(* EXCLUDE (season, game_id, play_id, record_id, received_at))::TEXT
        FROM typed_plays
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (season, game_id, play_id, record_id))))
    GROUP BY season, game_id, play_id, column_name
)
WHERE oldest IS DISTINCT FROM newest
GROUP BY ALL
