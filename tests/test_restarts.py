"""Tests that backfills, merges and refreshes skip completed work and recover from a crash at any point."""

from itertools import permutations

import pytest

from pressbox import Backfill, Lake
from pressbox.datasets import ROSTERS, SCHEDULES
from pressbox.gold.refresh import refresh_game_summary
from pressbox.plans.corrections import pbp_corrections_upsert
from pressbox.sources.tables import Table
from tests.support import data_file_mtimes, to_sorted_tuples

SEASONS = [2017, 2019, 2024, 2030]
BATCHES = (
    [(2023, "a", 1, "old"), (2024, "b", 2, "kept")],
    [(2023, "a", 4, None), (2023, "a", 3, "older")],
    [(2023, "c", 5, "new")],
)
EXPECTED_MERGED_ROWS = [
    (2023, "a", 4, None),
    (2023, "c", 5, "new"),
    (2024, "b", 2, "kept"),
]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a function that runs a job and crashes it just before it writes to a path containing a substring."""

    def run(path_substring, job):
        original_write = Table.write

        def write_or_crash(table, *args, **options):
            if path_substring in table.path:
                raise SimulatedCrash
            original_write(table, *args, **options)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, "write", write_or_crash)
            job()

    return run


@pytest.fixture
def versions(spark):
    return lambda rows: spark.createDataFrame(
        rows, "season int, id string, record_id long, value string"
    )


def read_current_rows(table):
    return to_sorted_tuples(table.read().select(table.schema.names))


@pytest.mark.parametrize("part", ["/ledger/", "/silver/", "/bronze/rosters"])
def test_resumed_backfill_matches_uninterrupted_run(
    spark, lake, landings, stopped_before, part
):
    datasets = [SCHEDULES, ROSTERS]
    baseline, interrupted = (
        Backfill(target_lake, landings["sf0.01"], SEASONS)
        for target_lake in (Lake.at(spark), lake)
    )
    baseline.run(datasets)
    stopped_before(part, lambda: interrupted.run(datasets))
    interrupted.run(datasets)
    outcomes = to_sorted_tuples(interrupted.outcomes(datasets))
    assert outcomes == to_sorted_tuples(baseline.outcomes(datasets))
    assert {status for _, _, status, _, _ in outcomes} >= {
        "published",
        "null_key",
        "no_rows",
    }


def test_restarted_backfill_skips_completed_work(lake, landings):
    Backfill(lake, landings["sf0.01"], [2023]).run([SCHEDULES], ["bronze"])
    bronze_mtimes = data_file_mtimes(lake.path("bronze", "schedules"))
    backfill = Backfill(lake, landings["sf0.01"], [2023, 2024])
    assert [report.published_seasons for report in backfill.run([SCHEDULES])] == [
        [2024],
        [2023, 2024],
    ]
    assert bronze_mtimes.items() <= data_file_mtimes(lake.root).items()
    assert backfill.run([SCHEDULES]) == []
    assert [report.published_seasons for report in backfill.reports([SCHEDULES])] == [
        [2023, 2024]
    ]


def test_refresh_rebuilds_only_seasons_with_new_rows(spark, lake, stopped_before):
    rows = [
        (1, 2023, 5, "2024-01-01"),
        (2, 2024, 7, "2024-02-01"),
        (3, 2024, 9, "2024-02-01 00:00:00.000001"),
    ]
    pbp_df = spark.createDataFrame(
        rows, "record_id long, season long, yards_gained int, at string"
    ).selectExpr(
        "*", "'g' AS game_id", "1.0D AS play_id", "at::timestamp_ntz AS received_at"
    )
    summary_table = lake.table("gold", "game_summary")
    assert refresh_game_summary(lake, pbp_df, until="2024-02-01") == [2023, 2024]
    mtimes_before = data_file_mtimes(summary_table.season_path(2023))

    stopped_before("/progress/", lambda: refresh_game_summary(lake, pbp_df))
    assert refresh_game_summary(lake, pbp_df) == [2024]
    assert refresh_game_summary(lake, pbp_df) == []
    assert to_sorted_tuples(
        summary_table.read().select("season", "plays", "yards")
    ) == [(2023, 1, 5), (2024, 1, 9)]
    assert data_file_mtimes(summary_table.season_path(2023)) == mtimes_before
