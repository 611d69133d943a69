SELECT season::INT AS season, game_id, date_trunc('hour', quoted_at) AS hour_start, count(*) AS quotes,
    first(spread_line ORDER BY quoted_at, record_id) AS first_spread,
    last(spread_line ORDER BY quoted_at, record_id) AS last_spread,
    min(spread_line) AS low_spread, max(spread_line) AS high_spread
FROM (SELECT DISTINCT * FROM betting_lines)
WHERE game_id IS NOT NULL AND quoted_at IS NOT NULL AND isfinite(spread_line)
GROUP BY ALL
