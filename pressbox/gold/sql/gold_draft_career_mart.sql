WITH RECURSIVE links AS (
    SELECT from_source, from_id, to_source, to_id FROM player_id_links
    UNION SELECT to_source, to_id, from_source, from_id FROM player_id_links
),
reached (scout_id, source, source_id) AS (
    SELECT scout_id, 'scout', scout_id FROM draft_picks
    UNION
    SELECT scout_id, to_source, to_id FROM reached JOIN links ON source = from_source AND source_id = from_id
),
identities AS (
    SELECT scout_id, count(source_id) AS roster_ids, if(roster_ids = 1, max(source_id), NULL) AS player_id
    FROM reached WHERE source = 'gsis' GROUP BY scout_id
),
careers AS (
    SELECT scout_id, count(*) AS weeks, sum(fantasy_points) AS points
    FROM (
        SELECT scout_id, fantasy_points FROM reached JOIN weekly_stats ON source = 'stats' AND source_id = stats_id
        WHERE week IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY scout_id, season, week ORDER BY record_id DESC) = 1
    )
    WHERE isfinite(fantasy_points)
    GROUP BY scout_id
),
players AS (
    SELECT player_id, last(full_name ORDER BY season, record_id) FILTER (full_name <> '') AS full_name,
        count(DISTINCT season) AS seasons
    FROM scored_rosters GROUP BY player_id
),
aliases AS (
    SELECT upper(trim(alias_code, ' ')) AS code, max(upper(trim(team, ' '))) AS current_code
    FROM team_aliases GROUP BY code HAVING count(DISTINCT upper(trim(team, ' '))) = 1
),
picks AS (
    SELECT season::INT AS season, league, pick, upper(trim(team, ' ')) AS code, scout_id FROM draft_picks
    WHERE league IS NOT NULL AND pick IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, league, pick ORDER BY record_id DESC) = 1
)
SELECT season, league, pick, coalesce(current_code, code) AS team, chart_points,
    CASE WHEN roster_ids = 1 THEN 'mapped' WHEN roster_ids > 1 THEN 'ambiguous' ELSE 'unmapped' END AS mapping,
    player_id, full_name,
    if(roster_ids = 1, coalesce(seasons, 0), NULL) AS roster_seasons,
    if(roster_ids = 1, coalesce(weeks, 0), NULL) AS weeks_played,
    if(roster_ids = 1, coalesce(points, 0), NULL) AS career_points
FROM picks
LEFT JOIN aliases USING (code)
LEFT JOIN draft_values USING (pick)
LEFT JOIN identities USING (scout_id)
LEFT JOIN careers USING (scout_id)
LEFT JOIN players USING (player_id)
