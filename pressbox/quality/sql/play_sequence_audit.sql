WITH steps AS (
    SELECT season, game_id, qtr, game_seconds_remaining,
        qtr < lag(qtr IGNORE NULLS) OVER game AS quarter_fell,
        lag(if(game_seconds_remaining IS NULL, NULL, [qtr, game_seconds_remaining::BIGINT]) IGNORE NULLS) OVER game AS timed,
        total_home_score < lag(total_home_score IGNORE NULLS) OVER game
            OR total_away_score < lag(total_away_score IGNORE NULLS) OVER game AS score_fell
    FROM plays
    WINDOW game AS (PARTITION BY season, game_id ORDER BY play_id)
)
SELECT season, game_id, count(*) AS plays,
    count(*) FILTER (quarter_fell) AS quarter_falls,
    count(*) FILTER (timed[1] = qtr AND timed[2] < game_seconds_remaining) AS clock_rises,
    count(*) FILTER (score_fell) AS score_falls,
    max(timed[2] - game_seconds_remaining) AS longest_gap_seconds
FROM steps
GROUP BY ALL
