SELECT this.season, this.stats_id, this.week, this.fantasy_points,
    count(*) AS weeks_played, sum(past.fantasy_points ORDER BY past.week) AS season_points,
    avg(past.fantasy_points ORDER BY past.week) FILTER (past.week >= this.week::BIGINT - 3) AS recent_mean,
    last(past.fantasy_points ORDER BY past.week) FILTER (past.week < this.week) AS previous_points
FROM weekly_points this
JOIN weekly_points past ON past.season = this.season AND past.stats_id = this.stats_id AND past.week <= this.week
GROUP BY ALL
