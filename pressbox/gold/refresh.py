"""Incremental refresh of the game summary, rebuilding only the seasons that received new plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, make_dt_interval
from pyspark.sql.types import StructType, TimestampNTZType

from pressbox.datasets.pbp import latest_plays
from pressbox.datasets.schedules import GAME_KEY
from pressbox.functions.times import timestamp_literal
from pressbox.functions.values import sum_or_zero
from pressbox.sources.landing import read_extract
from pressbox.sources.seasons import select_seasons
from pressbox.sources.tables import UNPARTITIONED, Lake

SUMMARY_TABLE = "game_summary"


def game_summary(pbp: DataFrame) -> DataFrame:
    """Aggregate play counts and yards per game, deduplicating corrected plays to their latest version."""
    by_game = latest_plays(pbp).groupBy(*GAME_KEY)
    return by_game.agg(
        count("*").alias("plays"),
        sum_or_zero("yards_gained").alias("yards"),
        F.max("record_id").alias("last_record_id"),
    )


def refresh_game_summary(
    lake: Lake, pbp: DataFrame, until: str | None = None
) -> list[int]:
    """Process rows received since the last refresh, up to the UTC time ``until``, and return the rebuilt seasons.

    The high watermark is saved to ``<lake>/progress/game_summary`` only after the summary is written,
    so a failed refresh is safe to retry. Rows must not land with a ``received_at`` at or before the
    saved watermark; use ``until`` to leave a margin for late-arriving data.
    """
    watermark_table = lake.table("progress", SUMMARY_TABLE, UNPARTITIONED)
    watermarks = watermark_table.read(
        StructType().add("received_at", TimestampNTZType())
    )
    last_watermark = watermarks.agg(F.max("received_at").cast("string")).first()[0]

    received_at = col("received_at")
    eligible_rows = (
        pbp if until is None else pbp.where(received_at <= timestamp_literal(until))
    )
    new_rows = (
        eligible_rows
        if last_watermark is None
        else eligible_rows.where(received_at > timestamp_literal(last_watermark))
    )
    seasons, new_watermark = (
        select_seasons(new_rows)
        .agg(collect_set("season"), F.max(received_at).cast("string"))
        .first()
    )
    if seasons:
        lake.table("gold", SUMMARY_TABLE).write(
            game_summary(select_seasons(eligible_rows, seasons)), rebalance=True
        )
        watermark_df = lake.spark.range(1, numPartitions=1).select(
            timestamp_literal(new_watermark).alias("received_at")
        )
        watermark_table.write(watermark_df, "append", loaded_at="refreshed_at")
    return sorted(seasons)


def gold_incremental_refresh(
    spark: SparkSession,
    landing: str,
    lake_root: str | None = None,
    recent_days: int = 120,
) -> DataFrame:
    """Refresh the game summary in two steps: historical rows first, then recently received rows.

    Returns the stored summary, with ``refreshed`` true for the seasons that the second step rebuilt.
    """
    lake = Lake.at(spark, lake_root)
    pbp = read_extract(spark, landing, "pbp")
    history_cutoff = F.max("received_at") - make_dt_interval(lit(recent_days))
    refresh_game_summary(
        lake, pbp, until=pbp.agg(history_cutoff.cast("string")).first()[0]
    )
    rebuilt_seasons = refresh_game_summary(lake, pbp)
    summary = lake.table("gold", SUMMARY_TABLE).read(
        game_summary(select_seasons(pbp)).schema
    )
    return summary.withColumn("refreshed", col("season").isin(rebuilt_seasons))
