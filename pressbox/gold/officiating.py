"""Referee penalty mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from pressbox.datasets.officials import clean_officials
from pressbox.datasets.pbp import read_landed_plays
from pressbox.datasets.schedules import GAME_KEY
from pressbox.functions.values import code, sum_or_zero
from pressbox.operators.columns import drop_nulls
from pressbox.sources.landing import read_landed


def aggregate_referee_penalties(plays: DataFrame, officials: DataFrame) -> DataFrame:
    """Aggregate penalties per referee and season. Each game is attributed to its most recently assigned referee."""
    assignments = clean_officials(officials.where(code("official_role") == "REFEREE"))
    referees = drop_nulls(assignments, "official_id").select(*GAME_KEY, "official_id")
    game_penalties = plays.groupBy(*GAME_KEY).agg(
        count_if("penalty").alias("penalties"),
        sum_or_zero("penalty_yards", col("penalty")).alias("penalty_yards"),
    )
    by_referee_season = game_penalties.join(referees, list(GAME_KEY)).groupBy(
        "season", "official_id"
    )
    return by_referee_season.agg(
        count("*").alias("games"),
        F.sum("penalties").alias("penalties"),
        F.sum("penalty_yards").alias("penalty_yards"),
        avg("penalties").alias("penalties_per_game"),
    )


def referee_penalty_rates(spark: SparkSession, landing: str) -> DataFrame:
    """Return penalty totals and penalties per game for each referee and season."""
    plays = read_landed_plays(spark, landing)
    return aggregate_referee_penalties(plays, read_landed(spark, landing, "officials"))
