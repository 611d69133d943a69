"""Tests that jobs on full-width play rows avoid unnecessary sorts and shuffles."""

from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from pressbox.gold import facts, star, warehouse
from pressbox.operators import dedup
from pressbox.plans import backfill, corrections, jobs, layouts, loads
from pressbox.quality import audits, rules
from pressbox.quality.expectations import Expectations, check_tables
from pressbox.runtime import session_defaults
from pressbox.streaming import layers
from tests.support import (
    assert_tables_equal,
    data_file_mtimes,
    shuffle_row_counts,
    to_sorted_tuples,
)
from tests.writes import (
    NUM_PLAYS,
    assert_counts_in_small_tasks,
    assert_efficient_writes,
    make_season_tables,
    watched_writes,
)


@pytest.fixture
def landing(land):
    return land(**make_season_tables())


def assert_corrections_applied(plays_df):
    assert (
        plays_df.count(),
        plays_df.where(col("record_id") >= NUM_PLAYS).count(),
    ) == (NUM_PLAYS, NUM_PLAYS // 100)


@pytest.mark.parametrize("word_bits", [dedup.WORD_BITS, 2])
def test_wide_dedup_matches_default_regardless_of_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(dedup, "WORD_BITS", word_bits)
    edge_case_key = "array(NULL, double('nan'), 0.0D, -0.0D)[id % 4]"
    df = spark.range(3000).selectExpr(
        "id AS record_id", f"if(id % 7 = 0, {edge_case_key}, id % 2800) AS key"
    )
    df = df.union(df.where(col("record_id") < 20))
    assert_tables_equal(
        dedup.deduplicate_latest(df, ["key"], wide=True),
        dedup.deduplicate_latest(df, ["key"]),
    )


@pytest.mark.parametrize("size, shuffled, file_count", [(40_000, 0, 8), (400, 400, 2)])
def test_load_is_rebalanced_only_to_avoid_small_files(
    spark, lake, size, shuffled, file_count
):
    table = lake.table("bronze", "plays", ("week", "season"))
    df = spark.range(size, numPartitions=4).selectExpr(
        "2024 season", "id % 2 week", "string(id) play_desc"
    )
    with watched_writes() as writes:
        table.replace_seasons(df, [2024])
    assert [(write.shuffled_plays, write.sorts) for write in writes] == [
        (shuffled, False)
    ]
    assert (table.read().count(), len(data_file_mtimes(table.path))) == (
        size,
        file_count,
    )


def test_session_default_persists_until_last_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_defaults(spark, {key: "5"}))
        second.enter_context(session_defaults(spark, {key: "5"}))
        first.close()
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None


def test_streaming_dedup_shuffles_plays_only_on_arrival(spark, landing):
    assert_corrections_applied(
        assert_efficient_writes(spark, layers.stream_pbp_dedup, landing, 1.1)
    )


def test_corrections_upsert_does_not_shuffle_existing_plays(spark, landing):
    assert_corrections_applied(
        assert_efficient_writes(spark, corrections.pbp_corrections_upsert, landing, 1.1)
    )


def test_silver_clean_shuffles_only_duplicate_plays(spark, landing):
    assert_corrections_applied(
        assert_efficient_writes(spark, jobs.pbp_silver_clean, landing, 0.1)
    )


def test_streaming_bronze_ingest_does_not_sort(spark, landing):
    assert (
        assert_efficient_writes(
            spark, layers.stream_pbp_bronze_ingest, landing, 0
        ).count()
        == NUM_PLAYS + NUM_PLAYS // 50
    )


def test_rules_to_silver_shuffles_only_duplicate_plays(spark, landing):
    assert_corrections_applied(
        assert_efficient_writes(spark, jobs.pbp_rules_to_silver, landing, 0.1)
    )


def test_weekly_layout_shuffles_plays_once(spark, landing):
    weeks_df = assert_efficient_writes(
        spark, layouts.silver_weekly_layout, landing, 1.1
    )
    assert to_sorted_tuples(weeks_df.select("week", "plays")) == [
        (0, NUM_PLAYS // 2),
        (1, NUM_PLAYS // 2),
    ]


def test_warehouse_publish_shuffles_only_duplicate_plays(spark, landing):
    assert not assert_efficient_writes(
        spark, warehouse.gold_warehouse_publish, landing, 0.1
    ).isEmpty()


def test_landing_to_gold_shuffles_only_duplicate_plays(spark, landing):
    assert ("fact_play", 2024, NUM_PLAYS) in to_sorted_tuples(
        assert_efficient_writes(spark, star.landing_to_gold, landing, 0.1)
    )


def test_bronze_to_silver_shuffles_only_duplicate_plays(spark, landing):
    outcomes_df = assert_efficient_writes(
        spark, jobs.pbp_bronze_to_silver, landing, 0.1
    )
    assert to_sorted_tuples(outcomes_df.select("status", "silver_rows")) == [
        ("published", NUM_PLAYS)
    ]


def test_backfill_shuffles_only_duplicate_plays(spark, landing):
    outcomes_df = assert_efficient_writes(
        spark, backfill.backfill_resume_after_stop, landing, 0.1
    )
    assert to_sorted_tuples(outcomes_df.select("dataset", "silver_rows")) == [
        ("pbp", NUM_PLAYS),
        ("rosters", 1),
        ("schedules", 1),
    ]


def test_row_reconciliation_uses_small_input_splits(spark, landing):
    with watched_writes() as writes:
        reconciliation_df = audits.layer_row_reconciliation(spark, landing)
    assert [write.split for write in writes] == ["32m"]
    assert (
        "pbp",
        2024,
        NUM_PLAYS + NUM_PLAYS // 50,
        0,
        NUM_PLAYS // 100,
        NUM_PLAYS // 100,
        NUM_PLAYS,
    ) in to_sorted_tuples(reconciliation_df)


def test_rule_quarantine_shuffles_only_replayed_records(spark, landing):
    assert assert_efficient_writes(
        spark, rules.pbp_rule_quarantine, landing, 0.1
    ).isEmpty()


def test_plays_without_ball_carrier_are_colocated_by_game_unless_skewed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plays_df = session.sql(
        """SELECT 2024 season, if(id < 100, 'usual', 'huge') game_id, int(if(id < 100, id, id * 65536)) play_id,
            'a' posteam, 'punt' play_type, 4 down, 0 yards_gained,
            if(id < 0, string(id), NULL) rusher_player_id, string(NULL) receiver_player_id
        FROM range(300)"""
    )
    games_df = session.sql(
        "SELECT 2024 season, 'usual' game_id, now() kickoff_at, 'dome' roof, 'A' home_team"
    )
    players_df = session.sql(
        "SELECT 2024 season, string(id) player_id, 'Pat' full_name, 'RB' position FROM range(9)"
    )
    fact_rows = (
        facts.fact_play(plays_df, games_df, players_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {(play.game_id, play.is_home) for play in fact_rows} == {
        ("usual", True),
        ("huge", None),
    }
    assert [
        len({play.task for play in fact_rows if play.game_id == game_id})
        for game_id in ("usual", "huge")
    ] == [1, 8]


@pytest.mark.parametrize("job", [facts.gold_fact_play, star.landing_to_gold])
def test_fact_play_is_sorted_in_small_shuffle_partitions(spark, landing, job):
    with watched_writes() as writes:
        job(spark, landing)
    advisory_sizes = {
        write.path.rpartition("/")[2]: write.shuffle_read
        for write in writes
        if "/gold/" in write.path
    }
    assert advisory_sizes.pop("fact_play") == "16m" and not any(advisory_sizes.values())


def test_uniqueness_check_shuffles_only_candidate_duplicate_keys(spark):
    games_df = spark.range(5000).selectExpr(
        "if(id < 3, NULL, string(id % 4990)) game_id", "id % 1000 points"
    )
    results_df = check_tables(
        {"games": games_df},
        {"games": Expectations(["game_id"], {"scored": "points > 0"})},
    )
    assert 0 < sum(shuffle_row_counts(results_df, "game_id")) < 50
    assert to_sorted_tuples(results_df.select("test_name", "failing_rows")) == [
        ("key_not_null", 3),
        ("key_unique", 9),
        ("scored", 5),
    ]


def test_only_small_gold_tables_are_rebalanced_on_write(spark, landing):
    with watched_writes() as writes:
        counts_df = star.landing_to_gold(spark, landing)
    rebalanced_tables = {
        write.path.rpartition("/")[2] for write in writes if write.rebalances
    }
    assert rebalanced_tables == {"dim_game", "dim_player", "fact_team_game"}
    assert ("fact_player_game", 2024, 2) in to_sorted_tuples(counts_df)


def test_large_partition_is_written_in_multiple_row_groups(spark, lake):
    table = lake.table("bronze", "plays")
    table.write(
        spark.range(400_000, numPartitions=1).selectExpr(
            "2024 season", "sha2(string(id), 512) play_desc"
        )
    )
    (metadata,) = map(pq.read_metadata, data_file_mtimes(table.path))
    assert (metadata.num_rows, metadata.num_row_groups) == (400_000, 2)


def test_silver_clean_detects_duplicates_in_small_tasks(spark, landing):
    assert_counts_in_small_tasks(spark, jobs.pbp_silver_clean, landing)


def test_streaming_bronze_ingest_uses_small_input_splits(spark, landing, monkeypatch):
    key = "spark.sql.files.maxPartitionBytes"
    split_sizes = set()
    monkeypatch.setattr(
        layers,
        "write_batch",
        lambda _, batch_df, __: split_sizes.add(
            batch_df.sparkSession.conf.get(key, None)
        ),
    )
    layers.stream_pbp_bronze_ingest(spark, landing)
    assert (split_sizes, spark.conf.get(key, None)) == ({"32m"}, None)


def test_bronze_and_silver_validation_use_small_input_splits(
    spark, landing, monkeypatch
):
    split_sizes = []
    original_gate_report = loads.gate_report

    def gate_report_spy(df, checks, seasons):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes", None))
        return original_gate_report(df, checks, seasons)

    monkeypatch.setattr(loads, "gate_report", gate_report_spy)
    assert to_sorted_tuples(
        jobs.pbp_bronze_to_silver(spark, landing).select("silver_rows")
    ) == [(NUM_PLAYS,)]
    assert split_sizes == ["32m", "32m"]
