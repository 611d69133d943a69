SELECT season::INT AS season, received_at::DATE AS received_day, count(*) AS row_count,
    count(*) FILTER (game_id IS NULL OR play_id IS NULL) AS null_keys,
    count(*) - count(posteam) AS null_posteam, count(*) - count(defteam) AS null_defteam,
    count(*) FILTER (received_at > play_time + INTERVAL 10 MINUTE) AS late_rows,
    null_keys > 0 OR 10 * greatest(null_posteam, null_defteam) > row_count AS alert
FROM pbp
GROUP BY season, received_day
