"""Test per-season validation during bronze ingestion, and that rejected loads leave the table unchanged."""

import math
from dataclasses import replace

import pandas as pd
import pytest

from pressbox import ingest_bronze, ingest_each_season, ingest_landed
from pressbox.datasets import PBP
from pressbox.errors import DataQualityError
from pressbox.plans.bronze import bronze_table
from pressbox.plans.loads import SeasonLoadResult
from tests.support import data_file_mtimes, to_sorted_tuples


@pytest.fixture
def plays(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "game_id string, play_id double, season bigint"
    )


def test_validates_seasons_independently_and_reports_first_failure(lake, plays):
    extract_df = plays(
        ("a", 1.0, 2022),
        ("a", 1.0, 2022),
        ("b", None, 2023),
        (None, 1.0, 2023),
        (None, None, 2023),
    )
    report = ingest_bronze(lake, PBP, extract_df, [2022, 2023, 2024])
    assert report.loads == (
        SeasonLoadResult(2022, "published", 2),
        SeasonLoadResult(2023, "null_key", 3, "null_game_id", 2),
        SeasonLoadResult(2024, "no_rows", 0, "min_rows", 0),
    )
    assert to_sorted_tuples(bronze_table(lake, PBP).read()) == [("a", 1.0, 2022)] * 2
    assert all(
        "/season=2022/" in file and ".snappy." in file
        for file in data_file_mtimes(report.path)
    )
    with pytest.raises(
        DataQualityError, match="2023 refused as null_key.*2024 refused as no_rows"
    ):
        report.raise_if_refused()


def test_empty_extract_fails_even_without_requested_seasons(lake, plays):
    with pytest.raises(DataQualityError, match="no season"):
        ingest_bronze(lake, PBP, plays()).raise_if_refused()


def test_nan_and_empty_string_are_valid_keys(lake, plays):
    assert ingest_bronze(lake, PBP, plays(("", math.nan, 2024))).published_seasons == [
        2024
    ]


@pytest.mark.parametrize(("least", "status"), [(2, "published"), (3, "no_rows")])
def test_minimum_row_count_is_inclusive(lake, plays, least, status):
    report = ingest_bronze(
        lake, replace(PBP, min_rows=least), plays(("a", 1.0, 2024), ("a", 2.0, 2024))
    )
    assert report.loads[0].status == status


def test_reload_overwrites_only_its_partition_and_rejected_load_changes_nothing(
    lake, plays
):
    table = bronze_table(lake, PBP)
    ingest_bronze(lake, PBP, plays(("old", 1.0, 2023), ("old", 1.0, 2024)))
    original_mtimes = data_file_mtimes(table.season_path(2023))

    ingest_bronze(lake, PBP, plays(("new", 1.0, 2023), ("new", 1.0, 2024)), 2024)
    ingest_bronze(lake, PBP, plays(), 2023)
    ingest_bronze(lake, PBP, plays((None, 1.0, 2023)), 2023)

    assert to_sorted_tuples(table.read()) == [("new", 1.0, 2024), ("old", 1.0, 2023)]
    assert data_file_mtimes(table.season_path(2023)) == original_mtimes


def test_reports_all_missing_columns_before_reading_rows(spark, lake):
    unreadable_df = spark.range(1).selectExpr(
        "raise_error('read')::string AS GAME_ID", "raise_error('read')::int season"
    )
    (load,) = ingest_bronze(lake, PBP, unreadable_df, 2024).loads
    assert (load.status, load.observed) == ("missing_columns", 2)
    assert "game_id, play_id" in load.failed_check


def test_loader_must_return_spark_dataframe(lake):
    with pytest.raises(TypeError, match="Spark DataFrame"):
        ingest_landed(
            lake, replace(PBP, loader=lambda spark, landing: pd.DataFrame()), "anywhere"
        )


def test_missing_season_column_defaults_to_requested_season(lake, plays):
    extract_df = plays(("a", 1.0, 0)).drop("season")
    ingest_bronze(lake, PBP, extract_df, 2024)
    assert to_sorted_tuples(bronze_table(lake, PBP).read()) == [("a", 1.0, 2024)]
    with pytest.raises(ValueError, match="exactly one season"):
        ingest_bronze(lake, PBP, extract_df, [2023, 2024])


def test_casts_string_season_and_rejects_invalid_values(spark, lake):
    extract_df = spark.createDataFrame(
        [("a", 1, "2024"), ("b", 1, "soon")],
        "game_id string, play_id int, season string",
    )
    report = ingest_bronze(lake, PBP, extract_df)
    assert [(load.season, load.status) for load in report.loads] == [
        (None, "wrong_season"),
        (2024, "published"),
    ]
    assert ingest_bronze(lake, PBP, extract_df, 2024).published_seasons == [2024]


def test_per_season_extracts_allow_schema_drift_but_not_rows_from_other_seasons(
    lake, plays
):
    extracts = {
        2021: plays(("a", 1.0, 0)).drop("season", "play_id"),
        2022: plays(("b", 1.0, 0))
        .drop("season")
        .selectExpr("*", "'x' AS `extra.note`"),
        2023: plays(("c", 1.0, 2023)),
        2024: plays(("d", 1.0, 2024), ("e", 1.0, 2023)),
    }
    report = ingest_each_season(lake, PBP, extracts.get, extracts)
    assert [load.status for load in report.loads] == [
        "missing_columns",
        "published",
        "published",
        "wrong_season",
    ]
    assert to_sorted_tuples(bronze_table(lake, PBP).read()) == [
        ("b", 1.0, "x", 2022),
        ("c", 1.0, None, 2023),
    ]


def test_merges_schemas_across_landing_files(lake, plays, tmp_path):
    for extra_column in ("one", "other"):
        landing_df = plays((extra_column, 1.0, 2024)).selectExpr(
            "*", f"true AS {extra_column}"
        )
        landing_df.write.parquet(f"{tmp_path}/pbp.parquet", mode="append")
    ingest_landed(lake, PBP, str(tmp_path))
    assert to_sorted_tuples(bronze_table(lake, PBP).read().select("one", "other")) == [
        (None, True),
        (True, None),
    ]


def test_season_path_template_loads_other_seasons_when_one_is_missing(
    lake, plays, tmp_path
):
    for season in (2023, 2024):
        plays((f"g{season}", 1.0, 0)).drop("season").write.parquet(
            f"{tmp_path}/{season}/pbp.parquet"
        )
    report = ingest_landed(lake, PBP, f"{tmp_path}/{{season}}", [2022, 2023, 2024])
    assert report.refused == [SeasonLoadResult(2022, "no_rows", 0, "extract_exists", 0)]
    assert to_sorted_tuples(bronze_table(lake, PBP).read()) == [
        ("g2023", 1.0, 2023),
        ("g2024", 1.0, 2024),
    ]
