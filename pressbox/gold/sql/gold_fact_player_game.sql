WITH involved AS (
    SELECT *, unnest(list_distinct([passer_player_id, rusher_player_id, receiver_player_id])) AS player_id FROM plays
),
roles AS (
    SELECT *, player_id = passer_player_id AS threw, player_id = rusher_player_id AS ran,
        player_id = receiver_player_id AS targeted
    FROM involved
)
SELECT season, game_id, player_id,
    count(*) FILTER (threw AND sack IS NOT TRUE) AS attempts,
    count(*) FILTER (threw AND complete_pass) AS completions,
    coalesce(sum(yards_gained) FILTER (threw AND complete_pass), 0)::BIGINT AS pass_yards,
    count(*) FILTER (ran) AS carries,
    coalesce(sum(yards_gained) FILTER (ran), 0)::BIGINT AS rush_yards,
    count(*) FILTER (targeted) AS targets,
    count(*) FILTER (targeted AND complete_pass) AS receptions,
    coalesce(sum(yards_gained) FILTER (targeted AND complete_pass), 0)::BIGINT AS receiving_yards,
    count(*) FILTER (ran AND touchdown) + count(*) FILTER (targeted AND complete_pass AND touchdown) AS touchdowns
FROM roles
GROUP BY season, game_id, player_id
