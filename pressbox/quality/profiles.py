"""Data profiling: schema previews, null rates, arrival delays and season availability."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    map_from_arrays,
    timestamp_diff,
)

from pressbox.datasets import CORE_DATASETS, DATASETS
from pressbox.errors import MissingSeasonError
from pressbox.functions.values import named
from pressbox.operators.columns import drop_nulls
from pressbox.quality.per_dataset import build_dataset_report
from pressbox.runtime import run_concurrently, create_small_df, union_all
from pressbox.sources.seasons import Seasons, normalize_seasons
from pressbox.sources.tables import Table

log = logging.getLogger(__name__)

MAX_PREVIEW_COLUMNS = 40
# The event-time column of each live feed.
EVENT_TIME_COLUMNS = {"pbp": "play_time", "betting_lines": "quoted_at"}
DELAY_SECONDS = {"minute": 60, "hour": 3600, "day": 86_400, "week": 7 * 86_400}


def preview_columns(
    df: DataFrame, limit: int = MAX_PREVIEW_COLUMNS
) -> list[tuple[int, str, str]]:
    """Return the position, name and data type of the first ``limit`` columns."""
    return [
        (ordinal, name, data_type)
        for ordinal, (name, data_type) in enumerate(df.dtypes[:limit], 1)
    ]


def null_profile(df: DataFrame, alert_rate: float = 0.10) -> DataFrame:
    """Compute the null rate of every column by season in a single scan.

    ``crossed`` flags a column whose rate crossed ``alert_rate`` in either direction since the previous
    season, which usually means that the provider changed the feed.
    """
    columns = [name for name in df.columns if name != "season"]
    counts_df = df.groupBy("season").agg(
        count("*").alias("row_count"),
        array(*(count(named(name)) for name in columns)).alias("filled"),
    )
    column_counts_df = counts_df.select(
        "season",
        "row_count",
        explode(map_from_arrays(lit(columns), "filled")).alias("column_name", "filled"),
    )
    null_count = col("row_count") - col("filled")
    rates_df = column_counts_df.select(
        "season",
        "column_name",
        "row_count",
        null_count.alias("null_count"),
        (null_count / col("row_count")).alias("null_rate"),
    )
    previous_rate = lag("null_rate").over(
        Window.partitionBy("column_name").orderBy("season")
    )
    crossed = (col("null_rate") > alert_rate) != (col("previous_rate") > alert_rate)
    return rates_df.withColumn("previous_rate", previous_rate).withColumn(
        "crossed", crossed.eqNullSafe(True)
    )


def delay_profile(df: DataFrame, event_time_col: str) -> DataFrame:
    """Count the rows per season that arrived more than a minute, an hour, a day and a week after their event time.

    Delays are measured in whole seconds. Rows with a null event time are excluded.
    """
    delay = timestamp_diff("SECOND", event_time_col, "received_at")
    by_season = drop_nulls(df, event_time_col).groupBy("season")
    return by_season.agg(
        count("*").alias("row_count"),
        *(
            count_if(delay > seconds).alias(f"over_one_{unit}")
            for unit, seconds in DELAY_SECONDS.items()
        ),
        F.max(delay).alias("longest_delay_seconds"),
    )


def season_request_report(table: Table, requests: Mapping[str, Seasons]) -> DataFrame:
    """Read the seasons of each named request from a table of games, and count the rows and games per season.

    The whole request fails if any of its seasons is missing. Its rows then flag the missing seasons and
    have null counts.
    """

    def run_request(request_name: str) -> DataFrame:
        seasons = normalize_seasons(requests[request_name])
        try:
            df = table.read_seasons(seasons)
        except MissingSeasonError as error:
            log.warning("request %s failed: %s", request_name, error)
            rows = [
                (season, season not in error.seasons, None, None) for season in seasons
            ]
            result_df = create_small_df(
                table.spark,
                rows,
                "season int, stored boolean, row_count bigint, games bigint",
            )
        else:
            result_df = df.groupBy("season").agg(
                lit(True).alias("stored"),
                count("*").alias("row_count"),
                count_distinct("game_id").alias("games"),
            )
        return result_df.select(lit(request_name).alias("request"), "*")

    return union_all(run_concurrently(table.spark, run_request, requests))


def dataset_schema_preview(spark: SparkSession, landing: str) -> DataFrame:
    """List the first 40 columns of the landed schedules, plays and rosters, with their stored data types."""
    extracts = run_concurrently(
        spark, lambda dataset: dataset.load(spark, landing), CORE_DATASETS
    )
    rows = [
        (dataset.name, *column)
        for dataset, extract_df in zip(CORE_DATASETS, extracts)
        for column in preview_columns(extract_df)
    ]
    return create_small_df(
        spark, rows, "dataset string, ordinal int, column_name string, data_type string"
    )


def column_null_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the null rate of every column of the landed schedules, plays and rosters, flagging sudden changes."""
    return build_dataset_report(spark, landing, lambda _, df: null_profile(df))


def feed_delay_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Profile the arrival delay of plays and quotes, which shows how long late data can still change a live metric."""
    feeds = [DATASETS[name] for name in EVENT_TIME_COLUMNS]
    return build_dataset_report(
        spark,
        landing,
        lambda feed, df: delay_profile(df, EVENT_TIME_COLUMNS[feed.name]),
        feeds,
    )
