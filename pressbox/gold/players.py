"""Player marts: season leaders and rolling weekly performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag

from pressbox.datasets.pbp import read_landed_plays
from pressbox.datasets.rosters import PLAYER_KEY, get_latest_players
from pressbox.datasets.weekly_stats import get_weekly_points
from pressbox.functions.values import sum_or_zero
from pressbox.gold.facts import unpivot_player_roles
from pressbox.operators.columns import drop_nulls
from pressbox.sources.landing import read_landed


def rank_yardage_leaders(
    plays: DataFrame, rosters: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each season's top passers, rushers and receivers by yards, including ties, with player names.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its local top N.
    """
    yardage_plays = unpivot_player_roles(plays).where(
        (col("role") == "rushing") | col("complete_pass")
    )
    totals = yardage_plays.groupBy(*PLAYER_KEY, col("role").alias("category")).agg(
        sum_or_zero("yards_gained").alias("yards")
    )
    rank = F.rank().over(
        Window.partitionBy("season", "category").orderBy(desc("yards"))
    )
    leaders = totals.withColumn("leader_rank", rank).where(col("leader_rank") <= top_n)
    player_names = get_latest_players(drop_nulls(rosters, "full_name")).select(
        *PLAYER_KEY, "full_name"
    )
    with_names = leaders.join(player_names, list(PLAYER_KEY), "left")
    return with_names.select(
        "season", "category", "player_id", "full_name", "yards", "leader_rank"
    )


def compute_rolling_points(points: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Add season-to-date totals, a rolling mean and the previous game's points to each player-week.

    Missed weeks count toward the rolling window's length but are not averaged in as zeros. Each window
    partition holds at most one row per week of a season.
    """
    season_window = Window.partitionBy("season", "stats_id").orderBy(
        col("week").cast("bigint")
    )
    return points.withColumns(
        {
            "weeks_played": count("*").over(season_window),
            "season_points": F.sum("fantasy_points").over(season_window),
            "recent_mean": avg("fantasy_points").over(
                season_window.rangeBetween(1 - window_weeks, Window.currentRow)
            ),
            "previous_points": lag("fantasy_points").over(season_window),
        }
    )


def season_yardage_leaders(spark: SparkSession, landing: str) -> DataFrame:
    """Return each season's top ten players in passing, rushing and receiving yards."""
    return rank_yardage_leaders(
        read_landed_plays(spark, landing), read_landed(spark, landing, "rosters")
    )


def player_rolling_form(spark: SparkSession, landing: str) -> DataFrame:
    """Return each player's weekly fantasy points with season-to-date totals and a four-week rolling mean."""
    return compute_rolling_points(
        get_weekly_points(read_landed(spark, landing, "weekly_stats"))
    )
