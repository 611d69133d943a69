WITH partners AS (
    SELECT stats_id, count(gsis_id) AS partners, max(gsis_id) AS partner
    FROM (
        SELECT from_id AS stats_id, to_id AS gsis_id FROM player_id_links
        WHERE from_source = 'stats' AND to_source = 'gsis'
        UNION
        SELECT to_id, from_id FROM player_id_links WHERE to_source = 'stats' AND from_source = 'gsis'
    )
    GROUP BY stats_id
),
mapped AS (
    SELECT DISTINCT record_id, season::INT AS season, week, stats_id, if(partners = 1, partner, stats_id) AS player_id,
        CASE WHEN partners = 1 THEN 'mapped' WHEN partners > 1 THEN 'ambiguous' ELSE 'unmapped' END AS mapping
    FROM weekly_stats LEFT JOIN partners USING (stats_id)
),
rates AS (
    SELECT season, count(*) FILTER (mapping <> 'mapped') / count(*) AS unmapped_rate FROM mapped GROUP BY season
)
SELECT *, unmapped_rate <= 0.1 AS season_passed FROM mapped JOIN rates USING (season)
