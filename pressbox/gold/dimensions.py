"""The player and game dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    datediff,
    explode,
    lag,
    lit,
    max_by,
    nullif,
    size,
    struct,
    trim,
    when,
)

from pressbox.datasets.rosters import normalize_rosters
from pressbox.datasets.schedules import GAME_KEY, GAME_TEAM_COLUMNS, read_landed_games
from pressbox.functions.values import finite_or_null
from pressbox.operators.columns import drop_nulls
from pressbox.operators.joins import join_lookup
from pressbox.sources.landing import read_landed
from pressbox.sources.tables import UNPARTITIONED, Lake


def dim_player(snapshots: DataFrame) -> DataFrame:
    """Build one row per player from each attribute's latest valid value, so sparse roster snapshots erase no data."""
    cleaned_attributes = {
        **{
            name: nullif(trim(name), lit(""))
            for name in ("full_name", "position", "team", "college")
        },
        **{name: finite_or_null(name) for name in ("height", "weight")},
        "birth_date": col("birth_date"),
    }
    recency = struct("season", "record_id")
    return snapshots.groupBy("player_id").agg(
        *(
            max_by(value, when(value.isNotNull(), recency)).alias(name)
            for name, value in cleaned_attributes.items()
        ),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        size(collect_set("season")).cast("bigint").alias("seasons"),
    )


def dim_game(games: DataFrame) -> DataFrame:
    """Build one row per game, with its outcome and the days since each team's previous game day that season."""
    home = col("home_score").cast("bigint")
    away = col("away_score").cast("bigint")
    outcome = (
        when(home > away, "home")
        .when(home < away, "away")
        .when(home == away, "tie")
        .otherwise("unplayed")
    )
    dimension = games.select(
        *GAME_KEY,
        col("kickoff_at").cast("date").alias("game_date"),
        *GAME_TEAM_COLUMNS,
        (home - away).alias("margin"),
        (home + away).alias("total_points"),
        outcome.alias("outcome"),
    )

    # Deduplicate first, so each window partition holds at most one row per date however many games a team has.
    team_games = dimension.select(
        "season", "game_date", explode(array(*GAME_TEAM_COLUMNS)).alias("team")
    )
    game_days = drop_nulls(team_games, "game_date", "team").distinct()
    previous_game_date = lag("game_date").over(
        Window.partitionBy("season", "team").orderBy("game_date")
    )
    rest_days = game_days.withColumn(
        "rest_days", datediff("game_date", previous_game_date)
    )
    for side in ("home", "away"):
        side_rest_days = rest_days.withColumnsRenamed(
            {"team": f"{side}_team", "rest_days": f"{side}_rest_days"}
        )
        dimension = join_lookup(
            dimension, side_rest_days, ("season", "game_date", f"{side}_team")
        )
    return dimension


def gold_dim_player(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/dim_player``, built from all roster rows."""
    players = dim_player(normalize_rosters(read_landed(spark, landing, "rosters")))
    return (
        Lake.at(spark, lake_root)
        .table("gold", "dim_player", UNPARTITIONED)
        .publish(players)
    )


def gold_dim_game(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return ``gold/dim_game``, built from the latest record for each game."""
    games = dim_game(read_landed_games(spark, landing))
    return Lake.at(spark, lake_root).table("gold", "dim_game").publish(games)
