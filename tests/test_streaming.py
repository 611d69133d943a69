"""Tests for streaming queries across restarts, crashes and late-arriving files."""

import os
import time
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pressbox.runtime import run_concurrently
from pressbox.sources.tables import Table
from pressbox.streaming import feeds
from pressbox.streaming.feeds import STATE_STORE_SETTINGS, read_feed
from pressbox.streaming.layers import (
    appended_plays_table,
    live_plays_table,
    start_live_plays,
    start_pbp_bronze,
)
from pressbox.streaming.monitors import start_feed_health, start_scoreboard
from pressbox.streaming.replay import ReplayedFeed, replay_with_restart
from tests.support import to_sorted_tuples

KICKOFF = datetime(2024, 9, 8, 17, 5)
TOUCHDOWN = {"record_id": 9, "touchdown": True, "play_time": KICKOFF}
MANY_TASKS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that creates a feed's source directory and returns its streaming DataFrame."""

    def open_feed(name):
        (tmp_path / name).mkdir()
        return read_feed(spark, str(tmp_path), name)

    return open_feed


@pytest.fixture
def deliver(landings, tmp_path):
    """Return a function that writes one file to a feed. Rows default to the same game; other omitted columns are null."""
    file_counter = count()

    def write_feed_file(name, *rows):
        schema = pq.read_schema(f"{landings['empty']}/{name}.parquet")
        file = tmp_path / name / f"{next(file_counter)}.parquet"
        records = [
            {"season": 2024, "game_id": "g", "received_at": KICKOFF, **row}
            for row in rows
        ]
        # Write outside the feed directory, then rename, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(records, schema), tmp_path / file.name)
        return (tmp_path / file.name).rename(file)

    return write_feed_file


def make_play(record_id, play_id, score=0):
    return {
        "record_id": record_id,
        "play_id": play_id,
        "total_home_score": score,
        "total_away_score": 0,
    }


def make_quote(record_id, **kickoff_offset):
    return {
        "record_id": record_id,
        "spread_line": float(record_id),
        "quoted_at": KICKOFF + timedelta(**kickoff_offset),
    }


def test_batch_retry_after_crash_is_idempotent(lake, feed, deliver, monkeypatch):
    pbp_stream = feed("pbp")
    original_write = Table.write

    def write_then_crash(table, *args, **options):
        original_write(table, *args, **options)
        raise RuntimeError("made-up crash")

    deliver("pbp", make_play(1, 1.0), make_play(1, 1.0), make_play(2, None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Table, "write", write_then_crash)
        start_pbp_bronze(lake, pbp_stream).awaitTermination()
    os.utime(deliver("pbp", make_play(3, 2.0)), (0, 1_000_000_000))
    start_pbp_bronze(lake, pbp_stream).awaitTermination()

    assert to_sorted_tuples(
        appended_plays_table(lake, "bronze").read().select("record_id")
    ) == [(1,), (1,), (3,)]
    assert to_sorted_tuples(
        appended_plays_table(lake, "quarantine").read().select("record_id")
    ) == [(2,)]


def test_live_silver_has_latest_record_after_each_batch(lake, feed, deliver):
    pbp_stream = feed("pbp")
    for play, latest_record_id in [
        (make_play(2, 1.0), 2),
        (make_play(3, 1.5), 3),
        (make_play(1, 1.0), 3),
    ]:
        deliver("pbp", play)
        start_live_plays(lake, pbp_stream).awaitTermination()
        (row,) = live_plays_table(lake, pbp_stream).stored.read().collect()
        assert row.record_id == latest_record_id and row.silver_loaded_at is not None


def test_running_feed_health_monitor_alerts_on_first_null_key(lake, feed, deliver):
    monitor = start_feed_health(lake, feed("pbp"), interval="1 second")
    try:
        for play_id, expected_health in [(1.0, (1, False)), (None, (2, True))]:
            deliver("pbp", {"play_id": play_id, "posteam": "A", "defteam": "B"})
            monitor.processAllAvailable()
            assert to_sorted_tuples(
                lake.table("live", "pbp_feed_health")
                .read()
                .select("row_count", "alert")
            ) == [expected_health]
    finally:
        monitor.stop()


def test_scoreboard_publishes_updated_games_and_does_not_regress_on_late_plays(
    spark, lake, feed, deliver
):
    pbp_stream = feed("pbp")
    deliver("pbp", make_play(1, 9.0, 7), {**make_play(2, 1.0, 3), "game_id": "other"})
    start_scoreboard(lake, pbp_stream).awaitTermination()
    deliver("pbp", make_play(3, 5.0, 0))
    start_scoreboard(lake, pbp_stream).awaitTermination()

    published_df = spark.read.parquet(lake.path("live", "scoreboard")).select(
        "batch_id", "game_id", "total_home_score"
    )
    assert to_sorted_tuples(published_df) == [(0, "g", 7), (0, "other", 3), (1, "g", 7)]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_concurrently_started_streams_all_get_state_store_settings(spark, lake):
    class Writer:
        """Stub stream writer that is slow to start."""

        def __getattr__(self, _):
            return lambda *args, **options: self

        def start(self):
            time.sleep(0.05)
            return {key: spark.conf.get(key, None) for key in STATE_STORE_SETTINGS}

    assert (
        run_concurrently(
            spark, lambda name: feeds.start(lake, name, Writer(), None), "abcd"
        )
        == [STATE_STORE_SETTINGS] * 4
    )


def test_replay_runs_multiple_batches_across_a_restart(spark, lake, landings):
    replayed_feed = ReplayedFeed(spark, landings["sf0.001"], "pbp")
    queries = []

    def start_query():
        queries.append(start_pbp_bronze(lake, replayed_feed.stream))
        return queries[-1]

    replay_with_restart(start_query, replayed_feed)
    assert [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ] == [[0, 1], [2]]
