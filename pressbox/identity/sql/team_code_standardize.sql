WITH aliases AS (
    SELECT upper(trim(alias_code, ' ')) AS code, max(upper(trim(team, ' '))) AS current_code
    FROM team_aliases
    GROUP BY code
    HAVING count(DISTINCT upper(trim(team, ' '))) = 1
),
mapped AS (
    SELECT season, game_id,
        coalesce(home.current_code, home_team) AS home_team, coalesce(away.current_code, away_team) AS away_team,
        (home.code IS NULL)::INT + (away.code IS NULL)::INT AS unmapped_sides
    FROM games
    LEFT JOIN aliases home ON home.code = games.home_team
    LEFT JOIN aliases away ON away.code = games.away_team
),
rates AS (SELECT season, sum(unmapped_sides) / (2 * count(*)) AS unmapped_rate FROM mapped GROUP BY season)
SELECT *, unmapped_rate <= 0.1 AS season_passed FROM mapped JOIN rates USING (season)
