WITH landed (dataset, season, record_id, row_key) AS (
    SELECT 'schedules', season, record_id, game_id FROM schedules
    UNION ALL SELECT 'pbp', season, record_id, try_cast(trunc(play_id) AS INT) || ' ' || game_id FROM pbp
    UNION ALL SELECT 'rosters', season, record_id, gsis_id FROM rosters
)
SELECT dataset, season::INT AS season, count(*) AS landed_rows, count(*) - count(row_key) AS bad_key_rows,
    count(row_key) - count(DISTINCT record_id) FILTER (row_key IS NOT NULL) AS replayed_rows,
    count(DISTINCT record_id) FILTER (row_key IS NOT NULL) - count(DISTINCT row_key) AS collapsed_rows,
    count(DISTINCT row_key) AS kept_rows
FROM landed
GROUP BY dataset, season
