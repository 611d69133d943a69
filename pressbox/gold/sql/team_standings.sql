WITH outcomes AS (SELECT *, points_for > points_against AS won FROM sides WHERE game_type = 'REG'),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY season, team ORDER BY kickoff_at NULLS LAST, game_id)
            - row_number() OVER (PARTITION BY season, team, won ORDER BY kickoff_at NULLS LAST, game_id) AS run
    FROM outcomes
),
records AS (
    SELECT season, team, count(*) FILTER (won) AS wins, count(*) FILTER (points_for < points_against) AS losses,
        count(*) FILTER (points_for = points_against) AS ties,
        sum(points_for)::BIGINT AS points_for, sum(points_against)::BIGINT AS points_against,
        (wins + ties / 2) / count(*) AS win_pct, max(if(won, run_length, 0))::INT AS longest_win_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY season, team, won, run) AS run_length FROM runs)
    GROUP BY season, team
)
SELECT *,
    (rank() OVER (PARTITION BY season ORDER BY win_pct DESC, points_for - points_against DESC))::INT AS season_rank
FROM records
