"""Tests for each dataset's cleaning rules and the silver data quality checks."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from pressbox import Dataset, bronze_to_silver, clean_silver
from pressbox.datasets import COMBINE_RESULTS, PBP, ROSTERS, SCHEDULES
from pressbox.datasets.pbp import PBP_LENIENT
from pressbox.errors import MissingColumnsError, MissingSeasonError
from pressbox.plans.bronze import ingest_unvalidated
from pressbox.plans.silver import silver_table
from pressbox.runtime import session_settings
from tests.support import data_file_mtimes, to_sorted_tuples


@pytest.fixture
def clean(spark, lake):
    """Return a function that writes rows to bronze, cleans all stored seasons and returns each season's status."""

    def run(dataset, schema, *rows, **options):
        ingest_unvalidated(
            lake, dataset, spark.createDataFrame(list(rows), f"season int, {schema}")
        )
        return {
            load.season: load.status
            for load in clean_silver(lake, dataset, **options).loads
        }

    return run


def stored(lake, dataset, *columns):
    return to_sorted_tuples(silver_table(lake, dataset).read().select(*columns))


def test_fractional_play_id_corrects_play_and_teams_are_not_trimmed(lake, clean):
    schema = (
        "record_id long, game_id string, play_id double, down double, posteam string"
    )
    rows = [
        (2024, 1, "g", 1.0, math.nan, "x"),
        (2024, 2, "g", 1.2, -2.7, " ßc"),
        (2024, 3, None, 1.0, 1.0, ""),
    ]
    clean(PBP, schema, *rows)
    assert stored(lake, PBP, "record_id", "play_id", "down", "posteam") == [
        (2, 1, -2, " SSC")
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_int_cast_rejects_only_affected_season(spark, clean, ansi):
    rows = [
        (2021, "g", math.nan, 1.0),
        (2022, "g", 1.0, 2.0**31),
        (2023, "g", 1.0, None),
        (2024, "g", None, 1.0),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        statuses = clean(PBP, "game_id string, play_id double, qtr double", *rows)
    assert statuses == {
        2021: "bad_cast",
        2022: "bad_cast",
        2023: "published",
        2024: "no_rows",
    }


def test_lenient_rules_publish_invalid_casts_as_nulls(lake, clean):
    rows = [(2021, "g", math.nan, 1.0, "kc"), (2021, "g", 1.0, 2.0**31, None)]
    clean(
        PBP_LENIENT, "game_id string, play_id double, qtr double, posteam string", *rows
    )
    assert stored(lake, PBP_LENIENT, "play_id", "qtr", "posteam") == [(1, None, None)]


def test_null_rate_of_exactly_ten_percent_passes(clean, caplog):
    rows = [
        (2022 + null_count, str(game), None if game < null_count else "kc")
        for null_count in (1, 2)
        for game in range(10)
    ]
    assert clean(SCHEDULES, "game_id string, home_team string", *rows) == {
        2023: "published",
        2024: "null_rate",
    }
    assert (
        "season 2024 refused as null_rate (home_team: 2 of 10 rows, 20.0%)"
        in caplog.text
    )


def test_rejected_season_preserves_existing_rows(lake, clean):
    clean(SCHEDULES, "game_id string, home_team string", (2024, "g", "kc"))
    mtimes_before = data_file_mtimes(silver_table(lake, SCHEDULES).path)
    assert clean(SCHEDULES, "game_id string, home_team string", (2024, "g", None)) == {
        2024: "null_rate"
    }
    assert data_file_mtimes(silver_table(lake, SCHEDULES).path) == mtimes_before


def test_skips_checks_on_missing_columns_and_tolerates_type_drift(lake, clean):
    clean(SCHEDULES, "game_id string, week string", (2023, "g", "3"))
    clean(
        SCHEDULES,
        "game_id string, week double, home_team string",
        (2024, "g", 4.0, "kc"),
    )
    report = clean_silver(lake, SCHEDULES)
    assert [load.skipped_checks for load in report.loads] == [
        ("home_team", "away_team"),
        ("away_team",),
    ]
    assert stored(lake, SCHEDULES, "season", "week", "home_team") == [
        (2023, 3, None),
        (2024, 4, "KC"),
    ]


def test_roster_dedup_keeps_most_complete_row_counting_blank_and_nan_as_populated(
    lake, clean
):
    clean(
        ROSTERS,
        "record_id long, gsis_id string, team string, full_name string, college string, weight double",
        (2024, 1, "p", " kc ", " \tA B ", "", math.nan),
        (2024, 2, "p", "la", "A B", "State", None),
        (2023, 3, "p", "ny", None, None, None),
        (2023, 4, "p", "sf", None, None, None),
    )
    assert stored(lake, ROSTERS, "season", "player_id", "team", "full_name") == [
        (2023, "p", "SF", None),
        (2024, "p", "KC", "\tA B"),
    ]


def test_rosters_without_profile_columns_are_deduplicated(lake, clean):
    clean(ROSTERS, "gsis_id string", (2024, "p"), (2024, "p"))
    assert stored(lake, ROSTERS, "player_id") == [("p",)]


def test_height_parsing_accepts_only_inches_or_feet_and_inches(lake, clean):
    expected_heights = {" 74 ": 74, "6-2": 74, "5-11": 71, "6-0": 72, "07": 7}
    expected_heights |= dict.fromkeys(
        ["6-12", "6-02", "7", "174", "74\n", "\t74", "٧٤", "6-", ""]
    )
    clean(
        COMBINE_RESULTS,
        "scout_id string, height_text string",
        *((2024, text, text) for text in expected_heights),
    )
    assert (
        dict(stored(lake, COMBINE_RESULTS, "scout_id", "height_inches"))
        == expected_heights
    )


def test_missing_season_or_key_column_raises_without_writing(spark, lake):
    ingest_unvalidated(
        lake,
        ROSTERS,
        spark.createDataFrame([(2023, "p")], "season int, gsis_id string"),
    )
    ingest_unvalidated(
        lake, ROSTERS, spark.createDataFrame([(2024, "p")], "season int, player string")
    )
    with pytest.raises(MissingSeasonError, match="1999"):
        clean_silver(lake, ROSTERS, [2023, 1999])
    with pytest.raises(MissingColumnsError, match="gsis_id"):
        clean_silver(lake, ROSTERS)
    assert not data_file_mtimes(silver_table(lake, ROSTERS).path)


@pytest.mark.parametrize(
    ("options", "stamps"),
    [
        ({}, ["silver_loaded_at"]),
        ({"loaded_at": "at"}, ["at"]),
        ({"loaded_at": None}, []),
    ],
)
def test_load_timestamp_column_can_be_renamed_or_omitted(lake, clean, options, stamps):
    clean(SCHEDULES, "game_id string", (2024, "g"), **options)
    assert [
        name
        for name, dtype in silver_table(lake, SCHEDULES).read().dtypes
        if dtype == "timestamp"
    ] == stamps


def test_silver_can_be_partitioned_by_season_and_week(lake, clean):
    clean(
        SCHEDULES,
        "game_id string, week int",
        (2024, "a", 1),
        (2024, "b", None),
        partition_by=("season", "week"),
    )
    assert any("/season=2024/week=1/" in file for file in data_file_mtimes(lake.root))
    assert stored(lake, SCHEDULES, "game_id", "week") == [("a", 1), ("b", None)]


def test_reload_overwrites_entire_season_when_partitioned_by_week(lake, clean):
    weekly_options = {"partition_by": ("season", "week")}
    clean(
        SCHEDULES,
        "game_id string, week int",
        (2023, "a", 1),
        (2024, "b", 1),
        **weekly_options,
    )
    clean(
        SCHEDULES,
        "game_id string, week int",
        (2024, "b", 2),
        seasons=2024,
        **weekly_options,
    )
    assert stored(lake, SCHEDULES, "season", "game_id", "week") == [
        (2023, "a", 1),
        (2024, "b", 2),
    ]


def test_season_rejected_at_ingest_is_not_cleaned_from_stale_bronze(spark, lake):
    games_df = spark.createDataFrame(
        [(2023, "a"), (2024, "b"), (2024, None)], "season int, game_id string"
    )
    ingest_unvalidated(lake, SCHEDULES, games_df)
    _, silver_report = bronze_to_silver(
        lake, replace(SCHEDULES, loader=lambda *_: games_df), "unused"
    )
    assert (
        silver_report.published_seasons
        == silver_table(lake, SCHEDULES).seasons()
        == [2023]
    )


def test_custom_dataset_requires_only_a_definition(spark, lake):
    tickets = Dataset(
        "tickets",
        ["id"],
        transform=lambda df: df.where(col("id") > 0),
        loader=lambda session, landing: session.range(3),
        silver_name="sold",
    )
    _, silver_report = bronze_to_silver(lake, tickets, "unused", 2024)
    assert silver_report.path.endswith("/silver/sold")
    assert stored(lake, tickets, "season", "id") == [(2024, 1), (2024, 2)]
