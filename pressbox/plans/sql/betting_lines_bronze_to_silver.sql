WITH kept AS (
    SELECT DISTINCT * REPLACE (
        season::INT AS season,
        if(isfinite(spread_line), spread_line, NULL) AS spread_line,
        if(isfinite(total_line), total_line, NULL) AS total_line
    )
    FROM betting_lines
    WHERE game_id IS NOT NULL AND quoted_at IS NOT NULL AND season IN (
        SELECT season FROM betting_lines GROUP BY ALL HAVING 10 * count_if(game_id IS NULL OR quoted_at IS NULL) <= count(*)
    )
)
SELECT * FROM kept
WHERE season IN (
    SELECT season FROM kept GROUP BY ALL HAVING 10 * least(count(book), count(spread_line)) >= 9 * count(*)
)
