WITH snapshots AS (
    SELECT player_id, season, week, team FROM scored_rosters
    WHERE week IS NOT NULL AND team IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY record_id DESC) = 1
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY player_id ORDER BY season, week)
            - row_number() OVER (PARTITION BY player_id, team ORDER BY season, week) AS run
    FROM snapshots
),
stints AS (
    SELECT player_id, team, min(season) AS from_season, first(week ORDER BY season, week) AS from_week,
        count(*) AS snapshots
    FROM runs
    GROUP BY player_id, team, run
)
SELECT player_id, (row_number() OVER career)::INT AS stint, team, from_season, from_week,
    lead(from_season) OVER career AS until_season, lead(from_week) OVER career AS until_week,
    snapshots, lead(from_season) OVER career IS NULL AS is_current
FROM stints
WINDOW career AS (PARTITION BY player_id ORDER BY from_season, from_week)
