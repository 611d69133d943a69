WITH cleaned AS (
    SELECT * REPLACE (
        season::INT AS season, upper(trim(team, ' ')) AS team, if(isfinite(win_line), win_line, NULL) AS win_line
    )
    FROM win_totals
    WHERE team IS NOT NULL AND book IS NOT NULL AND season IN (
        SELECT season FROM win_totals GROUP BY ALL HAVING 10 * count_if(team IS NULL OR book IS NULL) <= count(*)
    )
),
kept AS (
    SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY season, team, book ORDER BY record_id DESC) = 1
)
SELECT * FROM kept
WHERE season IN (SELECT season FROM kept GROUP BY ALL HAVING 10 * count(win_line) >= 9 * count(*))
