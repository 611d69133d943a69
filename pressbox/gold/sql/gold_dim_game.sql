WITH dated AS (SELECT *, kickoff_at::DATE AS game_date FROM games),
game_days AS (SELECT season, game_date, unnest([home_team, away_team]) AS team FROM dated)
SELECT season, game_id, game_date, home_team, away_team,
    home_score::BIGINT - away_score AS margin, home_score::BIGINT + away_score AS total_points,
    CASE sign(margin) WHEN 1 THEN 'home' WHEN -1 THEN 'away' WHEN 0 THEN 'tie' ELSE 'unplayed' END AS outcome,
    (game_date - (
        SELECT max(d.game_date) FROM game_days d
        WHERE d.season = g.season AND d.team = g.home_team AND d.game_date < g.game_date
    ))::INT AS home_rest_days,
    (game_date - (
        SELECT max(d.game_date) FROM game_days d
        WHERE d.season = g.season AND d.team = g.away_team AND d.game_date < g.game_date
    ))::INT AS away_rest_days
FROM dated g
