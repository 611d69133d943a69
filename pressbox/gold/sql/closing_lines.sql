SELECT games.season, game_id, book, count(*) AS quotes,
    first(spread_line ORDER BY quoted_at, quote.record_id) AS opening_spread,
    last(spread_line ORDER BY quoted_at, quote.record_id) AS closing_spread,
    last(total_line ORDER BY quoted_at, quote.record_id) AS closing_total,
    last(quoted_at ORDER BY quoted_at, quote.record_id) AS closed_at
FROM (SELECT DISTINCT * FROM betting_lines) quote JOIN games USING (season, game_id)
WHERE book IS NOT NULL AND isfinite(spread_line) AND quoted_at < kickoff_at
GROUP BY ALL
