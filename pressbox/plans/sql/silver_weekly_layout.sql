SELECT season, week, count(*) AS plays, count(DISTINCT game_id) AS games, count(*) AS stamped_rows,
    1::BIGINT AS load_times
FROM plays
GROUP BY season, week
