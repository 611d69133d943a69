"""Streaming jobs that update bronze and silver from live feeds. Their only state is the tables themselves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from pressbox.datasets.pbp import PBP, PLAY_KEY, PLAY_TEAM_COLUMNS, cast_plays
from pressbox.datasets.rosters import PLAYER_KEY, normalize_rosters, with_completeness
from pressbox.functions.values import any_null
from pressbox.runtime import run_concurrently, union_all
from pressbox.sources.merged import MergedTable
from pressbox.sources.tables import Lake, Table
from pressbox.streaming.feeds import BATCH_ID, start, write_batch
from pressbox.streaming.replay import ReplayedFeed, replay_with_restart

DESTINATIONS = ("bronze", "quarantine")


def appended_plays_table(lake: Lake, destination: str) -> Table:
    """Return a ``start_pbp_bronze`` sink: ``bronze`` for plays with all required keys, ``quarantine`` for the rest."""
    return lake.table(destination, "pbp_live", ("season", BATCH_ID))


def start_pbp_bronze(
    lake: Lake, pbp: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each raw row exactly once to bronze, or to quarantine if a required key is null."""
    has_null_key = any_null(PBP.required_keys)
    destination_filters = {"bronze": ~has_null_key, "quarantine": has_null_key}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_to_destination(destination: str) -> None:
            write_batch(
                appended_plays_table(lake, destination),
                batch_df.where(destination_filters[destination]),
                batch_id,
            )

        run_concurrently(batch_df.sparkSession, write_to_destination, DESTINATIONS)

    return start(
        lake, "pbp_bronze", pbp.writeStream.foreachBatch(process_batch), interval
    )


def live_plays_table(lake: Lake, pbp: DataFrame) -> MergedTable:
    """Return the silver table holding the latest record for each play in the feed."""
    return MergedTable(
        lake,
        "pbp_live",
        cast_plays(pbp).schema,
        PLAY_KEY,
        [desc("record_id")],
        "game_id",
    )


def live_rosters_table(lake: Lake, rosters: DataFrame) -> MergedTable:
    """Return the silver table holding the most complete record per player and season. Ties go to the latest."""
    order_by = [desc("completeness"), desc("record_id")]
    return MergedTable(
        lake,
        "rosters_live",
        _normalize_and_score_rosters(rosters).schema,
        PLAYER_KEY,
        order_by,
        "player_id",
    )


def start_live_plays(
    lake: Lake, pbp: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of plays into ``live_plays_table``. Corrections apply however late they arrive."""
    return _start_upsert_stream(live_plays_table(lake, pbp), cast_plays(pbp), interval)


def start_live_rosters(
    lake: Lake, rosters: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert roster snapshots into ``live_rosters_table``, never replacing a record with a less complete one."""
    return _start_upsert_stream(
        live_rosters_table(lake, rosters),
        _normalize_and_score_rosters(rosters),
        interval,
    )


def _normalize_and_score_rosters(rosters: DataFrame) -> DataFrame:
    return with_completeness(normalize_rosters(rosters))


def _start_upsert_stream(
    table: MergedTable, stream_df: DataFrame, interval: str | None
) -> StreamingQuery:
    return start(
        table.lake,
        table.name,
        stream_df.writeStream.foreachBatch(lambda batch_df, _: table.merge(batch_df)),
        interval,
    )


def stream_pbp_bronze_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Replay the landed plays into bronze and quarantine, and return each row's destination."""
    lake = Lake.at(spark)
    feed = ReplayedFeed(spark, landing, "pbp")
    replay_with_restart(lambda: start_pbp_bronze(lake, feed.stream), feed)
    ingested_df = union_all(
        appended_plays_table(lake, destination)
        .read(feed.stream.schema)
        .withColumn("destination", lit(destination))
        for destination in DESTINATIONS
    )
    return ingested_df.select("destination", "record_id", *PLAY_KEY, "received_at")


def stream_pbp_dedup(spark: SparkSession, landing: str) -> DataFrame:
    """Replay all columns of the landed plays into live silver, and return each play's situation and result."""
    situation_columns = (
        "week",
        "qtr",
        "down",
        "ydstogo",
        "yardline_100",
        *PLAY_TEAM_COLUMNS,
    )
    columns = (*PLAY_KEY, "record_id", *situation_columns, "play_type", "yards_gained")
    lake = Lake.at(spark)
    feed = ReplayedFeed(spark, landing, "pbp")
    replay_with_restart(lambda: start_live_plays(lake, feed.stream), feed)
    return live_plays_table(lake, feed.stream).read().select(*columns)


def stream_roster_most_complete(spark: SparkSession, landing: str) -> DataFrame:
    """Replay the landed rosters into live silver, and return one row per player and season."""
    lake = Lake.at(spark)
    feed = ReplayedFeed(spark, landing, "rosters")
    replay_with_restart(lambda: start_live_rosters(lake, feed.stream), feed)
    profile_columns = ("team", "position", "full_name", "college", "birth_date")
    return (
        live_rosters_table(lake, feed.stream)
        .read()
        .select(*PLAYER_KEY, "record_id", "completeness", *profile_columns)
    )
