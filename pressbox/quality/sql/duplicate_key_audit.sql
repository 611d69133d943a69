WITH keyed AS (
    SELECT season::INT AS season, game_id, try_cast(trunc(play_id) AS INT) AS play_id, pbp.play_id AS raw_play_id,
        record_id, row(*COLUMNS(* EXCLUDE (record_id, play_id, received_at))) AS content
    FROM pbp
)
SELECT season, game_id, play_id, count(*) AS copies, count(DISTINCT record_id) AS deliveries,
    count(DISTINCT raw_play_id) AS raw_play_ids, count(DISTINCT content) AS versions, versions > 1 AS conflicting
FROM keyed
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
GROUP BY season, game_id, play_id
HAVING copies > 1
