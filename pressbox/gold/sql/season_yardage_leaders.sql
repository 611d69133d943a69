WITH gains (season, category, player_id, yards_gained) AS (
    SELECT season, 'passing', passer_player_id, yards_gained FROM plays WHERE complete_pass
    UNION ALL SELECT season, 'receiving', receiver_player_id, yards_gained FROM plays WHERE complete_pass
    UNION ALL SELECT season, 'rushing', rusher_player_id, yards_gained FROM plays
),
totals AS (
    SELECT season, category, player_id, coalesce(sum(yards_gained), 0)::BIGINT AS yards
    FROM gains WHERE player_id IS NOT NULL GROUP BY ALL
),
full_names AS (SELECT season, player_id, arg_max(full_name, record_id) AS full_name FROM scored_rosters GROUP BY ALL)
SELECT season, category, player_id, full_name, yards,
    (rank() OVER (PARTITION BY season, category ORDER BY yards DESC))::INT AS leader_rank
FROM totals LEFT JOIN full_names USING (season, player_id)
QUALIFY leader_rank <= 10
