WITH checks (dataset, place, check_name) AS (
    VALUES ('schedules', 1, 'null_game_id'), ('schedules', 2, 'min_rows'),
        ('pbp', 1, 'null_game_id'), ('pbp', 2, 'null_play_id'), ('pbp', 3, 'min_rows'),
        ('rosters', 1, 'null_gsis_id'), ('rosters', 2, 'min_rows')
),
hits (dataset, season, check_name) AS (
    SELECT 'schedules', season, 'min_rows' FROM schedules
    UNION ALL SELECT 'schedules', season, 'null_game_id' FROM schedules WHERE game_id IS NULL
    UNION ALL SELECT 'pbp', season, 'min_rows' FROM pbp
    UNION ALL SELECT 'pbp', season, 'null_game_id' FROM pbp WHERE game_id IS NULL
    UNION ALL SELECT 'pbp', season, 'null_play_id' FROM pbp WHERE play_id IS NULL
    UNION ALL SELECT 'rosters', season, 'min_rows' FROM rosters
    UNION ALL SELECT 'rosters', season, 'null_gsis_id' FROM rosters WHERE gsis_id IS NULL
),
requested AS (
    SELECT *, unnest((SELECT list(DISTINCT season) || [max(season) + 1] FROM hits)) AS season FROM checks
),
judged AS (
    SELECT dataset, season::INT AS season, check_name, place, count(hits.season) AS observed,
        (observed > 0) = (check_name = 'min_rows') AS passed
    FROM requested LEFT JOIN hits USING (dataset, season, check_name)
    GROUP BY dataset, requested.season, check_name, place
)
SELECT dataset, season, check_name, observed, passed,
    place IS NOT DISTINCT FROM min(place) FILTER (NOT passed) OVER (PARTITION BY dataset, season) AS first_failure
FROM judged
