WITH mentions AS (
    SELECT season, record_id,
        unnest([passer_player_id, receiver_player_id, rusher_player_id, kicker_player_id]) AS gsis_id
    FROM pbp
),
issues (issue, season, entity_id, record_id) AS (
    SELECT 'unknown_game', season, game_id, record_id FROM pbp ANTI JOIN schedules USING (season, game_id)
    UNION ALL
    SELECT 'game_without_plays', season, game_id, record_id FROM schedules ANTI JOIN pbp USING (season, game_id)
    WHERE home_score IS NOT NULL
    UNION ALL
    SELECT 'unknown_player', season, gsis_id, record_id FROM mentions ANTI JOIN rosters USING (season, gsis_id)
)
SELECT issue, season::INT AS season, entity_id, count(DISTINCT record_id) AS records
FROM issues
WHERE entity_id IS NOT NULL
GROUP BY ALL
