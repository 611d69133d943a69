WITH cells (dataset, season, column_name, is_null) AS (
    SELECT 'schedules', season, 'home_team', home_team IS NULL FROM schedules
    UNION ALL SELECT 'schedules', season, 'away_team', away_team IS NULL FROM schedules
    UNION ALL SELECT 'pbp', season, 'posteam', posteam IS NULL FROM pbp
    UNION ALL SELECT 'pbp', season, 'defteam', defteam IS NULL FROM pbp
    UNION ALL SELECT 'rosters', season, 'position', position IS NULL FROM rosters
    UNION ALL SELECT 'rosters', season, 'team', team IS NULL FROM rosters
    UNION ALL SELECT 'rosters', season, 'depth_position', NULL FROM rosters
)
SELECT dataset, season::INT AS season, column_name, count(*) AS row_count, sum(is_null::INT)::BIGINT AS null_count,
    null_count / row_count AS null_rate,
    CASE WHEN null_count IS NULL THEN 'skipped' WHEN 10 * null_count > row_count THEN 'failed' ELSE 'passed' END
        AS verdict
FROM cells
GROUP BY dataset, season, column_name
