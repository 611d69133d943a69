WITH filled AS (
    SELECT 'schedules' AS dataset, season, count(*) AS row_count, count(COLUMNS(* EXCLUDE (season)))
    FROM schedules GROUP BY season
    UNION ALL BY NAME
    SELECT 'pbp' AS dataset, season, count(*) AS row_count, count(COLUMNS(* EXCLUDE (season)))
    FROM pbp GROUP BY season
    UNION ALL BY NAME
    SELECT 'rosters' AS dataset, season, count(*) AS row_count, count(COLUMNS(* EXCLUDE (season)))
    FROM rosters GROUP BY season
),
rates AS (
    SELECT dataset, season::INT AS season, column_name, row_count, row_count - present AS null_count,
        (row_count - present) / row_count AS null_rate
    FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (dataset, season, row_count)) INTO NAME column_name VALUE present)
)
SELECT *, lag(null_rate) OVER seasons AS previous_rate,
    coalesce((null_rate > 0.1) <> (lag(null_rate) OVER seasons > 0.1), false) AS crossed
FROM rates
WINDOW seasons AS (PARTITION BY dataset, column_name ORDER BY season)
