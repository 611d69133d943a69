SELECT season, game_id, count(*) AS plays, coalesce(sum(yards_gained), 0)::BIGINT AS yards,
    max(record_id) AS last_record_id,
    season IN (
        SELECT season FROM pbp WHERE received_at > (SELECT max(received_at) - INTERVAL 120 DAY FROM pbp)
    ) AS refreshed
FROM plays
GROUP BY season, game_id
