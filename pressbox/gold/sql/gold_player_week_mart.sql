WITH partners AS (
    SELECT stats_id, max(gsis_id) AS player_id
    FROM (
        SELECT from_id AS stats_id, to_id AS gsis_id FROM player_id_links
        WHERE from_source = 'stats' AND to_source = 'gsis'
        UNION
        SELECT to_id, from_id FROM player_id_links WHERE to_source = 'stats' AND from_source = 'gsis'
    )
    GROUP BY stats_id HAVING count(gsis_id) = 1
),
aliases AS (
    SELECT upper(trim(alias_code, ' ')) AS code, max(upper(trim(team, ' '))) AS current_code
    FROM team_aliases GROUP BY code HAVING count(DISTINCT upper(trim(team, ' '))) = 1
),
stats AS (SELECT DISTINCT * FROM weekly_stats LEFT JOIN partners USING (stats_id)),
weeks AS (
    SELECT season::INT AS season, week, player_id, coalesce(current_code, upper(trim(team, ' '))) AS team, snaps,
        if(isfinite(fantasy_points), fantasy_points, NULL) AS fantasy_points
    FROM stats LEFT JOIN aliases ON code = upper(trim(stats.team, ' '))
    WHERE player_id IS NOT NULL AND week IS NOT NULL
        AND season IN (SELECT season FROM stats GROUP BY season HAVING 10 * count(player_id) >= 9 * count(*))
    QUALIFY row_number() OVER (PARTITION BY season, week, player_id ORDER BY record_id DESC) = 1
),
current_games AS (
    SELECT season, week, coalesce(home.current_code, home_team) AS one, coalesce(away.current_code, away_team) AS other,
        (home.code IS NULL)::INT + (away.code IS NULL)::INT AS unmapped_sides
    FROM games LEFT JOIN aliases home ON home.code = home_team LEFT JOIN aliases away ON away.code = away_team
),
yards AS (
    SELECT season, week, player_id,
        sum(yards_gained) FILTER (player_id = passer_player_id AND complete_pass) AS passed,
        sum(yards_gained) FILTER (player_id = rusher_player_id) AS rushed,
        sum(yards_gained) FILTER (player_id = receiver_player_id AND complete_pass) AS received
    FROM (
        SELECT * EXCLUDE (week), unnest(list_distinct([passer_player_id, rusher_player_id, receiver_player_id])) AS player_id
        FROM plays
    )
    JOIN games USING (season, game_id)
    GROUP BY ALL
),
names AS (
    SELECT player_id, last(full_name ORDER BY season, record_id) FILTER (full_name <> '') AS full_name
    FROM scored_rosters GROUP BY player_id
)
SELECT w.season, w.week, w.player_id, full_name, team, snaps, fantasy_points, coalesce(passed, 0)::BIGINT AS pass_yards,
    coalesce(rushed, 0)::BIGINT AS rush_yards, coalesce(received, 0)::BIGINT AS receiving_yards,
    CASE
        WHEN team IS NOT NULL
            AND w.season IN (SELECT season FROM current_games GROUP BY ALL HAVING 5 * sum(unmapped_sides) <= count(*))
        THEN (SELECT count(*) FROM current_games g WHERE g.season = w.season AND g.week = w.week AND team IN (one, other))
    END AS team_games
FROM weeks w LEFT JOIN yards USING (season, week, player_id) LEFT JOIN names USING (player_id)
