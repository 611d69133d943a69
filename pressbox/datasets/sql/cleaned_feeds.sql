-- Views of the landed tables that the jobs' statements share.
WITH typed_plays AS (
    SELECT * REPLACE (
        season::INT AS season,
        try_cast(trunc(play_id) AS INT) AS play_id,
        try_cast(trunc(week) AS INT) AS week,
        try_cast(trunc(qtr) AS INT) AS qtr,
        try_cast(trunc(down) AS INT) AS down,
        try_cast(trunc(ydstogo) AS INT) AS ydstogo,
        try_cast(trunc(yardline_100) AS INT) AS yardline_100,
        upper(posteam) AS posteam,
        upper(defteam) AS defteam
    )
    FROM pbp
    WHERE game_id IS NOT NULL AND try_cast(trunc(pbp.play_id) AS INT) IS NOT NULL
),
plays AS (
    SELECT * FROM typed_plays
    QUALIFY row_number() OVER (PARTITION BY season, game_id, play_id ORDER BY record_id DESC) = 1
),
kept_schedules AS (
    SELECT * REPLACE (season::INT AS season, upper(home_team) AS home_team, upper(away_team) AS away_team)
    FROM schedules
    WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY record_id DESC) = 1
),
games AS (
    SELECT * REPLACE (trim(home_team, ' ') AS home_team, trim(away_team, ' ') AS away_team) FROM kept_schedules
),
results AS (
    SELECT * FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team <> away_team
),
sides AS (
    SELECT season, game_id, week, game_type, kickoff_at, home_team AS team, away_team AS opponent,
        true AS is_home, home_score AS points_for, away_score AS points_against
    FROM results
    UNION ALL
    SELECT season, game_id, week, game_type, kickoff_at, away_team, home_team, false, away_score, home_score
    FROM results
),
scored_rosters AS (
    SELECT record_id, gsis_id AS player_id, season::INT AS season, week,
        upper(trim(team, ' ')) AS team, upper(trim(team_abbr, ' ')) AS team_abbr,
        upper(trim(position, ' ')) AS position, status, jersey_number,
        trim(player_name, ' ') AS player_name, trim(full_name, ' ') AS full_name,
        trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
        college, height, weight, birth_date, age, received_at,
        list_count([
            team, team_abbr, position, player_name, full_name, first_name, last_name, college,
            height::TEXT, weight::TEXT, birth_date::TEXT, age::TEXT
        ])::INT AS completeness
    FROM rosters
    WHERE gsis_id IS NOT NULL
),
kept_rosters AS (
    SELECT * FROM scored_rosters
    QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY completeness DESC, record_id DESC) = 1
),
weekly_points AS (
    SELECT season::INT AS season, stats_id, week, fantasy_points
    FROM weekly_stats
    WHERE stats_id IS NOT NULL AND week IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, stats_id, week ORDER BY record_id DESC) = 1
        AND isfinite(fantasy_points)
),
-- What the silver checks say of each season if all of its landed rows are taken as bronze.
silver_verdicts AS (
    SELECT dataset, season, count(*) AS kept_rows,
        CASE
            WHEN bool_or(bad_cast) THEN 'bad_cast'
            WHEN 10 * (count(*) - least(count(one), count(other))) > count(*) THEN 'null_rate'
            ELSE 'published'
        END AS status
    FROM (
        SELECT 'schedules' AS dataset, season, home_team AS one, away_team AS other,
            week NOT BETWEEN -2147483648 AND 2147483647 AS bad_cast
        FROM kept_schedules
        UNION ALL
        SELECT 'rosters', season, position, team, false FROM kept_rosters
        UNION ALL
        SELECT 'pbp', season::INT, posteam, defteam,
            list_bool_or([
                number IS NOT NULL AND try_cast(trunc(number) AS INT) IS NULL
                FOR number IN [play_id, week, qtr, down, ydstogo, yardline_100]
            ])
        FROM pbp
        WHERE game_id IS NOT NULL AND play_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY season, game_id, trunc(play_id) + 0 ORDER BY record_id DESC) = 1
    )
    GROUP BY ALL
),
-- What becomes of each landed season on the whole way to silver.
season_outcomes AS (
    SELECT dataset, season, if(null_key, 'null_key', status) AS status, landed_rows,
        if(null_key, 0, landed_rows) AS bronze_rows,
        if(null_key OR silver_verdicts.status <> 'published', 0, kept_rows) AS silver_rows
    FROM (
        SELECT dataset, season::INT AS season, count(*) AS landed_rows, bool_or(keyless) AS null_key
        FROM (
            SELECT 'schedules' AS dataset, season, game_id IS NULL AS keyless FROM schedules
            UNION ALL SELECT 'pbp', season, game_id IS NULL OR play_id IS NULL FROM pbp
            UNION ALL SELECT 'rosters', season, gsis_id IS NULL FROM rosters
        )
        GROUP BY ALL
    )
    LEFT JOIN silver_verdicts USING (dataset, season)
)
