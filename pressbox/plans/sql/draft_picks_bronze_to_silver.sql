WITH kept AS (
    SELECT * REPLACE (
        season::INT AS season,
        upper(trim(team, ' ')) AS team,
        upper(trim(position, ' ')) AS position,
        trim(player_name, ' ') AS player_name
    )
    FROM draft_picks
    WHERE pick IS NOT NULL AND season NOT IN (SELECT season FROM draft_picks WHERE league IS NULL)
    QUALIFY row_number() OVER (PARTITION BY season, league, pick ORDER BY record_id DESC) = 1
)
SELECT * FROM kept
WHERE season IN (SELECT season FROM kept GROUP BY ALL HAVING 10 * count(team) >= 9 * count(*))
