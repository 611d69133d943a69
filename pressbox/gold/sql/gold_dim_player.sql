SELECT player_id,
    last(full_name ORDER BY season, record_id) FILTER (full_name <> '') AS full_name,
    last(position ORDER BY season, record_id) FILTER (position <> '') AS position,
    last(team ORDER BY season, record_id) FILTER (team <> '') AS team,
    last(trim(college, ' ') ORDER BY season, record_id) FILTER (trim(college, ' ') <> '') AS college,
    last(height ORDER BY season, record_id) FILTER (isfinite(height)) AS height,
    last(weight ORDER BY season, record_id) FILTER (isfinite(weight)) AS weight,
    last(birth_date ORDER BY season, record_id) FILTER (birth_date IS NOT NULL) AS birth_date,
    min(season) AS first_season, max(season) AS last_season, count(DISTINCT season) AS seasons
FROM scored_rosters
GROUP BY player_id
