WITH referees AS (
    SELECT season::INT AS season, game_id, official_id
    FROM officials
    WHERE upper(trim(official_role, ' ')) = 'REFEREE'
    QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY record_id DESC) = 1
)
SELECT season, official_id, count(DISTINCT game_id) AS games, count(*) FILTER (penalty) AS penalties,
    coalesce(sum(penalty_yards) FILTER (penalty), 0)::BIGINT AS penalty_yards, penalties / games AS penalties_per_game
FROM plays JOIN referees USING (season, game_id)
WHERE official_id IS NOT NULL
GROUP BY season, official_id
