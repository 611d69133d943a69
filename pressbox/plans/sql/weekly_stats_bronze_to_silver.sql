WITH kept AS (
    SELECT * REPLACE (
        season::INT AS season,
        upper(trim(team, ' ')) AS team,
        upper(trim(position, ' ')) AS position,
        if(isfinite(fantasy_points), fantasy_points, NULL) AS fantasy_points
    )
    FROM weekly_stats
    WHERE season NOT IN (SELECT season FROM weekly_stats WHERE stats_id IS NULL OR week IS NULL)
    QUALIFY row_number() OVER (PARTITION BY season, stats_id, week ORDER BY record_id DESC) = 1
)
SELECT * FROM kept
WHERE season IN (SELECT season FROM kept GROUP BY ALL HAVING 10 * least(count(team), count(position)) >= 9 * count(*))
