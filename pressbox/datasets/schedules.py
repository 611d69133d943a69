"""Schedule feed: one row per received game record, from the initial announcement to final score corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, upper

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import code
from pressbox.operators.columns import (
    transform_columns,
    cast_to_int_checked,
    drop_nulls,
)
from pressbox.operators.dedup import deduplicate_latest
from pressbox.sources.landing import read_landed

GAME_KEY = ("season", "game_id")
TEAM_KEY = ("season", "team")
GAME_TEAM_COLUMNS = ("home_team", "away_team")


def clean_schedules(bronze: DataFrame) -> DataFrame:
    """Return the latest record per game, with ``week`` cast to int and team codes uppercased but not trimmed."""
    games = deduplicate_latest(drop_nulls(bronze, "game_id"), GAME_KEY)
    return transform_columns(
        cast_to_int_checked(games, "week"), upper, *GAME_TEAM_COLUMNS
    )


SCHEDULES = Dataset(
    "schedules", ("game_id",), clean_schedules, dict.fromkeys(GAME_TEAM_COLUMNS, 0.10)
)


def get_latest_games(schedules: DataFrame) -> DataFrame:
    """Return the latest record per game with normalized team codes, without applying quality gates."""
    return transform_columns(
        deduplicate_latest(drop_nulls(schedules, "game_id"), GAME_KEY),
        code,
        *GAME_TEAM_COLUMNS,
    )


def read_landed_games(spark: SparkSession, landing: str) -> DataFrame:
    """Read schedules from the landing directory and deduplicate them with ``get_latest_games``."""
    return get_latest_games(read_landed(spark, landing, "schedules"))


def get_game_results(games: DataFrame) -> DataFrame:
    """Return the games that have both scores and two different teams."""
    return drop_nulls(games, "home_score", "away_score").where(
        col("home_team") != col("away_team")
    )


def filter_regular_season(results: DataFrame) -> DataFrame:
    """Keep only regular-season games."""
    return results.where(col("game_type") == "REG")


def unpivot_team_results(results: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team, adding team, opponent, is_home, points_for, points_against, margin."""

    def build_team_struct(team_side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{team_side}_team").alias("team"),
            col(f"{opponent_side}_team").alias("opponent"),
            lit(team_side == "home").alias("is_home"),
            col(f"{team_side}_score").alias("points_for"),
            col(f"{opponent_side}_score").alias("points_against"),
        )

    team_results = results.select(
        "*",
        inline(
            array(build_team_struct("home", "away"), build_team_struct("away", "home"))
        ),
    )
    return team_results.withColumn(
        "margin", col("points_for").cast("bigint") - col("points_against")
    )
