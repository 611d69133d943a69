WITH snaps AS (SELECT *, trim(posteam, ' ') AS team FROM plays WHERE play_type IN ('pass', 'run'))
SELECT season, game_id, team, opponent, is_home, points_for, points_against, count(play_id) AS snaps,
    coalesce(sum(yards_gained) FILTER (play_type = 'pass'), 0)::BIGINT AS pass_yards,
    coalesce(sum(yards_gained) FILTER (play_type = 'run'), 0)::BIGINT AS rush_yards,
    count(*) FILTER (interception OR fumble_lost) AS turnovers,
    count(*) FILTER (down = 3) AS third_downs,
    count(*) FILTER (down = 3 AND first_down) AS third_down_conversions
FROM sides LEFT JOIN snaps USING (season, game_id, team)
GROUP BY ALL
