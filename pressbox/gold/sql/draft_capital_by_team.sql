WITH owned AS (
    SELECT season::INT AS season, league, pick, upper(trim(team, ' ')) AS team
    FROM draft_picks
    WHERE league IS NOT NULL AND pick IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, league, pick ORDER BY record_id DESC) = 1
),
teams AS (
    SELECT season, league, team, count(*) AS picks, count(*) - count(chart_points) AS unvalued_picks,
        coalesce(sum(chart_points), 0)::BIGINT AS chart_points
    FROM owned LEFT JOIN draft_values USING (pick)
    WHERE team IS NOT NULL
    GROUP BY season, league, team
)
SELECT *, chart_points / nullif(sum(chart_points) OVER (PARTITION BY season, league), 0) AS draft_share FROM teams
