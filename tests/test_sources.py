"""Tests for table I/O, text file parsing and scratch storage."""

import json
import os
from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, listagg

from pressbox.datasets import SCHEDULES
from pressbox.errors import MissingSeasonError, PressboxError
from pressbox.plans.bronze import quarantine_malformed_records
from pressbox.plans.layouts import publish_plays, dry_run_write_modes
from pressbox.runtime import run_concurrently, session_settings
from pressbox.sources import files
from pressbox.sources.fetched import fetch_extract
from pressbox.sources.landing import read_extract, read_text
from pressbox.sources.parquet import PARQUET_WRITE_SETTINGS
from pressbox.sources.scratch import materialize, get_shared_folder
from pressbox.sources.seasons import select_seasons
from tests.support import executed_plan, to_sorted_tuples

TEXT_SCHEMA = "id int, at timestamp_ntz, notes string"
# Synthetic edge cases for the CSV and JSON parsers.
NOTES = [
    None,
    "",
    "  padded ",
    'a "quote", \\ \\N',
    "line\nbreak\r\nand\rreturn",
    "null",
    '\0"\0',
    "再確認 𝒳",
]
NOTES.append("long " * 8000)


@pytest.fixture
def games(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "game_id string, season int")


def test_read_seasons_keeps_season_column_and_prunes_partitions(lake, games):
    table = lake.table("bronze", "games")
    table.write(games(("a", 2022), ("b", 2023), ("c", 2024)))
    assert to_sorted_tuples(table.read_seasons(2024)) == [("c", 2024)]
    assert to_sorted_tuples(table.read_seasons([2022, 2023, 2022])) == [
        ("a", 2022),
        ("b", 2023),
    ]
    assert all("season=2024" in file for file in table.read_seasons(2024).inputFiles())
    with pytest.raises(MissingSeasonError) as exc_info:
        table.read_seasons([2024, 1999, 2000])
    assert exc_info.value.seasons == (1999, 2000)


def test_write_modes_on_partitioned_and_unpartitioned_tables(lake, games):
    existing_df = games(("a", 2023), ("b", 2024))
    batch_df = games(("c", 2024))
    remaining_ids = {}
    for layout, mode, _, row_count, game_ids in to_sorted_tuples(
        dry_run_write_modes(lake, existing_df, batch_df, listagg("game_id"))
    ):
        assert row_count == len(game_ids)
        remaining_ids[layout, mode] = remaining_ids.get((layout, mode), "") + "".join(
            sorted(game_ids)
        )
    for layout, expected_after_overwrite in {"season": "ac", "flat": "c"}.items():
        actual = [
            remaining_ids[layout, mode]
            for mode in ("append", "overwrite", "ignore", "error")
        ]
        assert actual == ["abc", expected_after_overwrite, "ab", "ab"]


def test_failed_write_preserves_existing_season(lake, games):
    table = lake.table("bronze", "games")
    table.write(games(("a", 2024)))
    with pytest.raises(Exception, match="made-up failure"):
        table.write(
            games(("b", 2024)).selectExpr(
                "raise_error('made-up failure')::string AS game_id", "season"
            )
        )
    assert to_sorted_tuples(table.read()) == [("a", 2024)]


@pytest.mark.parametrize("chosen", [{}, dict.fromkeys(PARQUET_WRITE_SETTINGS, "77")])
def test_concurrent_writes_leave_session_config_unchanged(spark, lake, games, chosen):
    with session_settings(spark, chosen):
        conf_before = spark.conf.getAll
        run_concurrently(
            spark,
            lambda name: lake.table("bronze", name).write(games(("a", 2024))),
            "abcd",
        )
        assert spark.conf.getAll == conf_before


def test_week_correction_removes_play_from_old_partition(spark, lake):
    schema = "record_id long, season int, game_id string, play_id double, week double"
    original = (1, 2024, "g", 1.0, 1.0)
    correction = (2, 2024, "g", 1.0, 2.0)
    for rows in ([original], [original, correction]):
        published_df = publish_plays(
            lake,
            "weekly",
            spark.createDataFrame(rows, schema),
            ("season", "week"),
            None,
        )
    assert to_sorted_tuples(published_df) == [(2, 2024, "g", 1, 2)]


def test_season_filter_is_pushed_down_to_parquet_scan(spark, landings):
    df = select_seasons(
        read_extract(spark, landings["sf0.001"], "pbp"), [2023, 2024]
    ).select("season")
    assert "PushedFilters: [In(season, [2023,2024])]" in executed_plan(df)


def csv_line(*fields):
    return ",".join(
        "" if field is None else '"' + str(field).replace('"', '""') + '"'
        for field in fields
    )


def json_line(*fields):
    return json.dumps(dict(zip(("id", "at", "notes"), fields)))


@pytest.mark.parametrize(
    ("file_format", "header", "line"),
    [("csv", "id,at,notes\n", csv_line), ("json", "", json_line)],
)
def test_text_round_trips_and_malformed_records_are_quarantined(
    spark, lake, tmp_path, file_format, header, line
):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    malformed_line = line("TBD", None, "two\nlines " * 500)
    lines = [
        malformed_line,
        *(line(index, timestamp.isoformat(), note) for index, note in enumerate(NOTES)),
    ]
    (tmp_path / "landed").write_bytes((header + "\n".join(lines) + "\n").encode())

    valid_df = quarantine_malformed_records(
        lake,
        SCHEDULES,
        read_text(spark, f"{tmp_path}/landed", file_format, TEXT_SCHEMA),
    )

    assert to_sorted_tuples(valid_df) == [
        (index, timestamp, note) for index, note in enumerate(NOTES)
    ]
    ((source, raw_text, _, _),) = to_sorted_tuples(
        lake.table("quarantine", "schedules_unfit", None).read()
    )
    assert source.endswith("/landed") and raw_text.strip("\n") == malformed_line


def test_fetch_calls_provider_once_per_request_on_executors(spark, tmp_path):
    def fake_provider(season):
        (tmp_path / str(season)).touch(exist_ok=False)
        return pd.DataFrame(
            {
                "unwanted": 1,
                "process": os.getpid(),
                "season": [season] * (season - 2022),
            }
        )

    extract_df = fetch_extract(
        spark, fake_provider, [2022, 2023, 2024], "season int, process bigint"
    )
    assert to_sorted_tuples(extract_df.select("season")) == [(2023,), (2024,), (2024,)]
    assert extract_df.where(col("process") == os.getpid()).isEmpty()


def test_fetch_infers_schema_when_none_is_given(spark):
    kickoff = datetime(2023, 3, 12, 2, 30)

    def fake_provider(season):
        return {
            "game_id": pa.array(["g", None], pa.string_view()),
            "kickoff_at": [kickoff, None],
            "week": [1.5, None],
        }

    extract_df = fetch_extract(spark, fake_provider, [2024])
    assert extract_df.dtypes == [
        ("game_id", "string"),
        ("kickoff_at", "timestamp_ntz"),
        ("week", "double"),
    ]
    assert to_sorted_tuples(extract_df) == [(None, None, None), ("g", kickoff, 1.5)]


def test_fetch_fails_when_declared_column_is_missing(spark):
    with pytest.raises(PythonException, match="game_id"):
        fetch_extract(
            spark,
            lambda season: {"season": [season]},
            [2024],
            "season int, game_id string",
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PressboxError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_make_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))
