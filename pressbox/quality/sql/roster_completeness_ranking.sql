-- Rows of equal completeness are placed pile by pile, starting with the pile that holds the newest.
WITH piled AS (
    SELECT *,
        max(record_id) OVER (PARTITION BY season, player_id, completeness, (record_id % 4093 + 4093) % 4093) AS pile
    FROM (SELECT DISTINCT * FROM scored_rosters)
)
SELECT record_id, season, player_id, team, team_abbr, position, player_name, full_name, first_name, last_name,
    completeness,
    rank() OVER (rivals ORDER BY completeness DESC)::INT AS score_rank,
    row_number() OVER (rivals ORDER BY completeness DESC, pile DESC, record_id DESC)::INT AS place
FROM piled
WINDOW rivals AS (PARTITION BY season, player_id)
