WITH edges AS (
    SELECT sides.season, team, points_for::BIGINT - points_against - if(is_home, spread_line, -spread_line) AS edge
    FROM sides JOIN betting_lines USING (season, game_id)
    WHERE isfinite(spread_line) AND quoted_at < kickoff_at
    QUALIFY row_number() OVER (PARTITION BY sides.season, game_id, team ORDER BY quoted_at DESC, record_id DESC) = 1
)
SELECT season, team, count(*) AS games, count(*) FILTER (edge > 0) AS covers, count(*) FILTER (edge = 0) AS pushes,
    count(*) FILTER (edge < 0) AS misses, avg(edge) AS mean_edge
FROM edges
GROUP BY ALL
