WITH offers AS (
    SELECT season::INT AS season, upper(trim(team, ' ')) AS team, book, last(win_line ORDER BY record_id) AS win_line
    FROM win_totals
    WHERE team IS NOT NULL AND book IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT season, team, book, win_line, count(game_id) AS games, count(*) FILTER (points_for > points_against) AS wins
    FROM offers LEFT JOIN (SELECT * FROM sides WHERE game_type = 'REG') USING (season, team)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN games = 0 OR isfinite(win_line) IS NOT TRUE THEN 'void'
        WHEN wins = win_line THEN 'push'
        ELSE if(wins > win_line, 'over', 'under')
    END AS outcome
FROM counted
