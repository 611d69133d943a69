"""Build change feeds and history tables from snapshot-only sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    upper,
    when,
)

from pressbox.datasets.rosters import normalize_rosters
from pressbox.datasets.schedules import GAME_KEY, GAME_TEAM_COLUMNS
from pressbox.functions.values import concat_matching_names
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import deduplicate_latest
from pressbox.operators.windows import SLICE_COLUMN, SlicedWindow
from pressbox.sources.landing import read_landed
from pressbox.sources.tables import UNPARTITIONED, Lake

TRACKED_COLUMNS = ("kickoff_at", *GAME_TEAM_COLUMNS, "home_score", "away_score")


def schedule_changes(schedules: DataFrame) -> DataFrame:
    """Return each game's first record and every update to a tracked column, with the next change's record id."""
    tracked_df = transform_columns(
        drop_nulls(schedules, "game_id"), upper, *GAME_TEAM_COLUMNS
    ).select("record_id", *GAME_KEY, *TRACKED_COLUMNS)
    game_window = SlicedWindow(GAME_KEY, ["record_id"])
    lagged_df = game_window.lag(
        game_window.cut(tracked_df.distinct()), struct(*TRACKED_COLUMNS), "before"
    )

    is_new = col("before").isNull()
    changed_columns = concat_matching_names(
        {
            name: ~is_new & ~col(name).eqNullSafe(col("before")[name])
            for name in TRACKED_COLUMNS
        }
    )
    changes_df = lagged_df.where(is_new | (changed_columns != "")).select(
        "record_id",
        *GAME_KEY,
        when(is_new, "insert").otherwise("update").alias("change_type"),
        changed_columns.alias("changed_columns"),
        *TRACKED_COLUMNS,
        SLICE_COLUMN,
    )
    return game_window.lead(changes_df, col("record_id"), "next_record_id").drop(
        SLICE_COLUMN
    )


def team_stints(rosters: DataFrame) -> DataFrame:
    """Return one row per continuous player-team stint (SCD Type 2), valid until the next stint's first week.

    Rows are first deduplicated to one per player and week, so window partition size is bounded by the
    number of weeks, no matter how often a player is redelivered.
    """
    valid_df = drop_nulls(normalize_rosters(rosters), "week", "team")
    snapshots_df = deduplicate_latest(valid_df, ("player_id", "season", "week"))
    player_window = Window.partitionBy("player_id").orderBy("season", "week")
    stint_starts_df = snapshots_df.select(
        "player_id",
        "season",
        "week",
        "team",
        row_number().over(player_window).alias("place"),
        count("*").over(Window.partitionBy("player_id")).alias("last_place"),
        lag("team").over(player_window).eqNullSafe(col("team")).alias("stayed"),
    ).where(~col("stayed"))

    next_start_row = lead("place").over(player_window)
    return stint_starts_df.select(
        "player_id",
        row_number().over(player_window).alias("stint"),
        "team",
        col("season").alias("from_season"),
        col("week").alias("from_week"),
        lead("season").over(player_window).alias("until_season"),
        lead("week").over(player_window).alias("until_week"),
        (coalesce(next_start_row, col("last_place") + 1) - col("place")).alias(
            "snapshots"
        ),
        next_start_row.isNull().alias("is_current"),
    )


def schedules_change_feed(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return the schedule change feed: new games, rescheduled kickoffs, final and corrected scores."""
    changes_df = schedule_changes(read_landed(spark, landing, "schedules"))
    return (
        Lake.at(spark, lake_root)
        .table("silver", "schedule_changes")
        .publish(changes_df)
    )


def player_team_history(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return each player's team history, with the validity interval of each stint."""
    stints_df = team_stints(read_landed(spark, landing, "rosters"))
    return (
        Lake.at(spark, lake_root)
        .table("silver", "player_team_history", UNPARTITIONED)
        .publish(stints_df)
    )
