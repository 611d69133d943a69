"""Streaming aggregations over the play feed: daily data quality metrics and a live scoreboard.

Neither uses a watermark, because late rows must never be dropped. State is one row per day or game.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pressbox.datasets.pbp import (
    PBP,
    PLAY_KEY,
    PLAY_TEAM_COLUMNS,
    SCORE_COLUMNS,
    cast_plays,
)
from pressbox.datasets.schedules import GAME_KEY
from pressbox.functions.values import any_null, code
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.sources.tables import Lake
from pressbox.streaming.feeds import read_latest_updates, publish_updates, start
from pressbox.streaming.replay import ReplayedFeed, replay_with_restart

FEED_HEALTH = "pbp_feed_health"
SCOREBOARD = "scoreboard"
LATE_AFTER_MINUTES = 10
SCOREBOARD_COLUMNS = ("qtr", "game_seconds_remaining", "posteam", *SCORE_COLUMNS)


def feed_health(pbp: DataFrame) -> DataFrame:
    """Count rows with null keys, rows with null teams and late rows per season and arrival date.

    ``alert`` flags the conditions that would fail a season's validation: any null key, or a team
    column whose null rate exceeds its threshold.
    """
    is_late = col("received_at") - make_dt_interval(mins=lit(LATE_AFTER_MINUTES)) > col(
        "play_time"
    )
    daily_metrics_df = pbp.groupBy(
        "season", col("received_at").cast("date").alias("received_day")
    ).agg(
        count("*").alias("row_count"),
        count_if(any_null(PBP.required_keys)).alias("null_keys"),
        *(
            count_if(isnull(column)).alias(f"null_{column}")
            for column in PBP.max_null_rates
        ),
        count_if(is_late).alias("late_rows"),
    )
    alert = col("null_keys") > 0
    for column, max_null_rate in PBP.max_null_rates.items():
        alert |= col(f"null_{column}") / col("row_count") > max_null_rate
    return daily_metrics_df.withColumn("alert", alert)


def scoreboard(pbp: DataFrame) -> DataFrame:
    """Return each game's score and clock at its highest ``play_id``, unaffected by late or corrected earlier plays."""
    plays_df = transform_columns(
        drop_nulls(cast_plays(pbp), *SCORE_COLUMNS), code, "posteam"
    )
    games_df = plays_df.groupBy(*GAME_KEY).agg(
        F.max(struct("play_id", "record_id", *SCOREBOARD_COLUMNS)).alias("furthest"),
        F.max("received_at").alias("updated_at"),
    )
    return games_df.select(*GAME_KEY, "furthest.*", "updated_at").drop("record_id")


def start_feed_health(
    lake: Lake, pbp: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Overwrite ``<lake>/live/pbp_feed_health`` after each micro-batch."""
    table = lake.table("live", FEED_HEALTH)
    writer = feed_health(pbp).writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _: table.write(batch_df.repartition("season"))
    )
    return start(lake, FEED_HEALTH, writer, interval)


def start_scoreboard(
    lake: Lake, pbp: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the games updated in each micro-batch to ``<lake>/live/scoreboard``."""
    return publish_updates(lake, SCOREBOARD, scoreboard(pbp), interval)


def stream_null_rate_monitor(spark: SparkSession, landing: str) -> DataFrame:
    """Replay the landed plays through the feed health monitor, and return its daily metrics."""
    columns = (*PLAY_KEY, *PLAY_TEAM_COLUMNS, "play_time", "received_at")
    lake = Lake.at(spark)
    feed = ReplayedFeed(spark, landing, "pbp", columns)
    replay_with_restart(lambda: start_feed_health(lake, feed.stream), feed)
    return lake.table("live", FEED_HEALTH).read(feed_health(feed.stream).schema)


def stream_live_scoreboard(spark: SparkSession, landing: str) -> DataFrame:
    """Replay the landed plays through the scoreboard, and return the latest published row for each game."""
    columns = (*PLAY_KEY, "record_id", *SCOREBOARD_COLUMNS, "received_at")
    lake = Lake.at(spark)
    feed = ReplayedFeed(spark, landing, "pbp", columns)
    replay_with_restart(lambda: start_scoreboard(lake, feed.stream), feed)
    return read_latest_updates(
        lake, SCOREBOARD, scoreboard(feed.stream).schema, GAME_KEY
    )
