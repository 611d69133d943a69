SELECT dataset, season, coalesce(status, 'no_rows') AS status,
    coalesce(bronze_rows, 0) AS bronze_rows, coalesce(silver_rows, 0) AS silver_rows
FROM (SELECT DISTINCT unnest(['schedules', 'pbp', 'rosters']) AS dataset, season FROM season_outcomes)
LEFT JOIN season_outcomes USING (dataset, season)
