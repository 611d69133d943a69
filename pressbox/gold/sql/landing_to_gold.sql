WITH published AS (SELECT dataset, season FROM season_outcomes WHERE status = 'published')
SELECT table_name, season, count(*) AS row_count
FROM (
    SELECT 'dim_game' AS table_name, season FROM games
    UNION ALL SELECT 'fact_play', season FROM plays
    UNION ALL SELECT 'fact_team_game', season FROM sides
    UNION ALL
    SELECT 'fact_drive', season FROM plays
    WHERE drive IS NOT NULL AND play_type IN ('pass', 'run', 'punt', 'field_goal')
    GROUP BY season, game_id, drive
    UNION ALL
    SELECT 'fact_player_game', season
    FROM (SELECT season, game_id, unnest([passer_player_id, rusher_player_id, receiver_player_id]) AS who FROM plays)
    WHERE who IS NOT NULL
    GROUP BY season, game_id, who
)
WHERE season IN (SELECT season FROM published GROUP BY season HAVING count(*) = 3)
GROUP BY ALL
UNION ALL
SELECT 'dim_player', NULL, count(DISTINCT player_id) FROM kept_rosters
WHERE season IN (SELECT season FROM published WHERE dataset = 'rosters')
HAVING EXISTS (SELECT season FROM published GROUP BY season HAVING count(*) = 3)
