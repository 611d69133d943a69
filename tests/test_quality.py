"""Test data quality reports and row rules on edge cases that the sample tables do not cover."""

import math
from itertools import product

from pressbox import clean_silver
from pressbox.datasets import PBP, SCHEDULES
from pressbox.plans.bronze import ingest_unvalidated
from pressbox.quality.audits import find_duplicate_plays
from pressbox.quality.changes import dry_run_clean
from pressbox.quality.gate_reports import required_columns_report
from pressbox.quality.profiles import season_request_report
from pressbox.quality.rules import validate_and_route_rows
from tests.support import data_file_mtimes, to_sorted_tuples


def test_required_columns_check_is_case_sensitive(spark):
    extracts = {
        "right": spark.sql("SELECT 1 game_id, 1 play_id"),
        "upper": spark.sql("SELECT 1 GAME_ID, 1 PLAY_ID"),
    }
    assert to_sorted_tuples(required_columns_report(spark, extracts, [PBP])) == [
        ("pbp", "right", "", True),
        ("pbp", "upper", "game_id,play_id", False),
    ]


def test_missing_season_fails_entire_request(spark, lake):
    table = lake.table("bronze", "games")
    table.write(
        spark.createDataFrame(
            [("a", 2024), ("a", 2024), (None, 2024)], "game_id string, season int"
        )
    )
    assert to_sorted_tuples(
        season_request_report(table, {"gap": [1999, 2024], "one": 2024})
    ) == [
        ("gap", 1999, False, None, None),
        ("gap", 2024, True, None, None),
        ("one", 2024, True, 3, 1),
    ]


def test_each_distinct_row_is_either_valid_or_quarantined_even_after_rules_change(
    spark, lake
):
    schema = "record_id long, yards int, season int"
    df = spark.createDataFrame(
        [(1, -5, 2023), (1, -5, 2023), (2, None, 2024), (2, None, 2024), (3, 7, 2024)],
        schema,
    )
    valid_table = lake.table("screened", "gains")

    quarantined_df = validate_and_route_rows(
        lake, "gains", df, {"loss": "yards < 0", "uneven": "yards % 2 <> 0"}
    )
    assert to_sorted_tuples(quarantined_df) == [
        (1, -5, 2023, "loss,uneven"),
        (3, 7, 2024, "uneven"),
    ]
    assert to_sorted_tuples(valid_table.read()) == [(2, None, 2024)]

    assert to_sorted_tuples(
        validate_and_route_rows(lake, "gains", df, {"long": "yards > 5"})
    ) == [(3, 7, 2024, "long")]
    assert to_sorted_tuples(valid_table.read()) == [(1, -5, 2023), (2, None, 2024)]


def test_duplicate_play_version_count_matches_distinct_row_count(spark):
    payloads = product(
        [None, "", "a", "ab"], [None, "", "a", "b"], [None, 0.0, -0.0, math.nan]
    )
    payload_df = spark.createDataFrame(
        list(payloads) * 2, "one string, other string, number double"
    )
    pbp = payload_df.selectExpr(
        "*", "2024 AS season", "'g' AS game_id", "1.0D AS play_id", "1L AS record_id"
    )
    assert to_sorted_tuples(find_duplicate_plays(pbp).select("copies", "versions")) == [
        (payload_df.count(), payload_df.distinct().count())
    ]


def test_dry_run_counts_changes_without_writing(spark, lake):
    def ingest_rows(*rows):
        ingest_unvalidated(
            lake,
            SCHEDULES,
            spark.createDataFrame(
                list(rows), "season int, game_id string, roof string"
            ),
        )

    ingest_rows(
        (2024, "same", "open"),
        (2024, "altered", "open"),
        (2024, "filled", None),
        (2024, "lost", None),
    )
    clean_silver(lake, SCHEDULES)
    ingest_rows(
        (2024, "same", "open"),
        (2024, "altered", "dome"),
        (2024, "filled", "dome"),
        (2024, "new", "dome"),
    )
    mtimes_before = data_file_mtimes(lake.root)

    changes_df = dry_run_clean(lake, SCHEDULES, ["season", "game_id"], 2024)

    assert to_sorted_tuples(changes_df) == [
        (2024, "game_id", 1, 1, 0),
        (2024, "roof", 2, 0, 1),
    ]
    assert data_file_mtimes(lake.root) == mtimes_before
