WITH last_plays AS (
    SELECT season, game_id, play_id AS last_play_id,
        total_home_score AS feed_home_score, total_away_score AS feed_away_score
    FROM plays
    WHERE total_home_score IS NOT NULL AND total_away_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, game_id ORDER BY play_id DESC) = 1
)
SELECT season, game_id, home_score, away_score, last_play_id, feed_home_score, feed_away_score,
    CASE
        WHEN last_play_id IS NULL THEN 'no_plays'
        WHEN home_score = feed_home_score AND away_score = feed_away_score THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM games LEFT JOIN last_plays USING (season, game_id)
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
