WITH deliveries AS (
    SELECT DISTINCT record_id, season::INT AS season, game_id, kickoff_at,
        upper(home_team) AS home_team, upper(away_team) AS away_team, home_score, away_score
    FROM schedules
    WHERE game_id IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER game = 1 AS is_new,
        concat_ws(
            ',',
            if(kickoff_at IS DISTINCT FROM lag(kickoff_at) OVER game, 'kickoff_at', NULL),
            if(home_team IS DISTINCT FROM lag(home_team) OVER game, 'home_team', NULL),
            if(away_team IS DISTINCT FROM lag(away_team) OVER game, 'away_team', NULL),
            if(home_score IS DISTINCT FROM lag(home_score) OVER game, 'home_score', NULL),
            if(away_score IS DISTINCT FROM lag(away_score) OVER game, 'away_score', NULL)
        ) AS differing
    FROM deliveries
    WINDOW game AS (PARTITION BY season, game_id ORDER BY record_id)
)
SELECT record_id, season, game_id,
    if(is_new, 'insert', 'update') AS change_type, if(is_new, '', differing) AS changed_columns,
    kickoff_at, home_team, away_team, home_score, away_score,
    lead(record_id) OVER (PARTITION BY season, game_id ORDER BY record_id) AS next_record_id
FROM compared
WHERE is_new OR differing <> ''
