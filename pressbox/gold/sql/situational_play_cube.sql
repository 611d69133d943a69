WITH snaps AS (
    SELECT *, trim(posteam, ' ') AS team,
        CASE WHEN yardline_100 > 50 THEN 'own' WHEN yardline_100 > 20 THEN 'opponent' ELSE 'red' END AS field_zone
    FROM plays
    WHERE play_type IN ('pass', 'run') AND posteam IS NOT NULL AND down IS NOT NULL AND yardline_100 IS NOT NULL
)
SELECT grouping(season, team, down, field_zone)::INT AS rollup_mask, season, team, down, field_zone,
    count(*) AS plays, avg((play_type = 'pass')::INT) AS pass_rate, avg((first_down IS TRUE)::INT) AS first_down_rate,
    avg(yards_gained) AS mean_yards
FROM snaps
GROUP BY CUBE (season, team, down, field_zone)
HAVING count(*) > 0
