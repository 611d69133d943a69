"""Tests for the CLI commands, run on the shared Spark session."""

import json
import shutil

import pytest

from pressbox.cli import main
from tests.support import to_sorted_tuples


@pytest.fixture
def pressbox(lake, landings):
    """Return a CLI runner that expands the LAKE and LANDING placeholders to the --lake and --landing options."""
    options = {
        "LAKE": ["--lake", lake.root],
        "LANDING": ["--landing", landings["sf0.01"]],
    }
    return lambda command: main(
        [arg for token in command.split() for arg in options.get(token, [token])]
    )


def test_ingest_then_clean_logs_path_season_and_row_count(pressbox, lake, caplog):
    assert pressbox("ingest schedules LANDING LAKE --season 2023 2024") == 0
    assert pressbox("clean schedules LAKE --season 2024") == 0
    silver = lake.table("silver", "schedules_clean")
    assert lake.table("bronze", "schedules").seasons() == [
        2023,
        2024,
    ] and silver.seasons() == [2024]
    assert (
        f"{silver.path}: season 2024 written, {silver.read().count()} rows"
        in caplog.messages
    )


def test_command_fails_on_rejected_or_missing_season(pressbox, lake, capsys):
    assert pressbox("refine rosters LANDING LAKE --season 1999 2024") == 1
    assert lake.table("silver", "rosters_clean").seasons() == [2024]
    assert pressbox("clean rosters LAKE --season 1999") == 1
    assert "holds no season 1999" in capsys.readouterr().err


def test_command_fails_without_input_data(pressbox, tmp_path, capsys):
    assert pressbox("clean rosters LAKE") == 1
    assert pressbox(f"ingest rosters --landing {tmp_path} LAKE") == 1
    assert f"no table at {tmp_path}/rosters.parquet" in capsys.readouterr().err


def test_backfill_accepts_datasets_layers_and_seasons(pressbox, lake):
    assert (
        pressbox(
            "backfill LANDING LAKE --datasets officials win_totals --layers bronze --season 2024"
        )
        == 0
    )
    assert lake.table("silver", "officials_clean").seasons() == []
    assert (
        pressbox(
            "backfill LANDING LAKE --datasets officials --layers silver --season 2024"
        )
        == 0
    )
    assert (
        lake.table("silver", "officials_clean").seasons()
        == lake.table("bronze", "win_totals").seasons()
        == [2024]
    )


def test_backfill_with_rejected_season_fails_again_on_retry(pressbox, capsys):
    for _ in range(2):
        assert (
            pressbox("backfill LANDING LAKE --datasets schedules --season 2019 2024")
            == 1
        )
        assert "season 2019 refused as null_key" in capsys.readouterr().err


def test_refine_accepts_partition_columns_and_row_rules(pressbox, lake, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"opener": "week = 1"}))
    options = f"--partition-by week season --rules {tmp_path}/rules.json"
    assert pressbox(f"refine schedules LANDING LAKE --season 2024 {options}") == 0
    silver = lake.table("silver", "schedules_clean")
    assert (
        silver.stored_layout() == ("week", "season")
        and silver.read().where("week = 1").isEmpty()
    )


def test_ingest_parses_json_with_declared_schema(pressbox, lake, tmp_path):
    # The second line is intentionally malformed.
    (tmp_path / "schedules.json").write_text(
        '{"game_id": "g", "season": 2024}\n{"game_id": \n'
    )
    assert pressbox(f"ingest schedules --landing {tmp_path} LAKE --format json") == 0
    assert lake.table("bronze", "schedules").read().count() == 1
    assert lake.table("quarantine", "schedules_unfit").read().count() == 1


def test_fetch_loads_client_data_into_requested_seasons(
    spark, pressbox, lake, tmp_path
):
    # Stub of a data provider's client.
    (tmp_path / "made_up_client.py").write_text(
        "def games(season):\n    return {'game_id': [f'g{season}']}\n"
    )
    spark.sparkContext.addPyFile(str(tmp_path / "made_up_client.py"))
    assert (
        pressbox(
            "fetch schedules LAKE --client made_up_client:games --season 2023 2024"
        )
        == 0
    )
    assert to_sorted_tuples(lake.table("bronze", "schedules").read()) == [
        ("g2023", 2023),
        ("g2024", 2024),
    ]


def test_diff_reports_no_changes_after_clean(pressbox, capsys):
    assert pressbox("refine schedules LANDING LAKE --season 2024") == 0
    assert pressbox("diff schedules LAKE --season 2024 --key game_id") == 0
    output = capsys.readouterr().out
    assert "|column_name|" in output and "|2024" not in output


def test_preview_lists_first_columns(pressbox, capsys):
    assert pressbox("preview pbp LANDING --columns 2") == 0
    assert capsys.readouterr().out.split() == [
        "1",
        "record_id",
        "bigint",
        "2",
        "game_id",
        "string",
    ]


def test_run_forwards_rules_and_rejects_unsupported_options(spark, pressbox, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"long": "yards_gained > 60"}))
    assert (
        pressbox(
            f"run pbp_rule_quarantine LANDING LAKE --rules {tmp_path}/rules.json --output {tmp_path}/out"
        )
        == 0
    )
    assert {row.reasons for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        "long"
    }
    assert pressbox("run column_null_profile LANDING LAKE") == 1


def test_job_can_read_bronze_layer_instead_of_landing_folder(
    spark, pressbox, lake, tmp_path
):
    assert pressbox("ingest schedules LANDING LAKE --season 2024") == 0
    assert (
        pressbox(
            f"run team_strength_ratings --landing {lake.root}/bronze --output {tmp_path}/out"
        )
        == 0
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("season").distinct()
    ) == [(2024,)]


def test_refresh_is_incremental(pressbox, capsys):
    assert pressbox("refresh LANDING LAKE") == pressbox("refresh LANDING LAKE") == 0
    assert capsys.readouterr().out.splitlines()[-1] == "seasons rebuilt: none"


def test_gold_is_built_from_silver_and_published_to_configured_sink(
    spark, pressbox, lake, tmp_path
):
    assert pressbox("gold LAKE") == 1
    assert pressbox("backfill LANDING LAKE --season 2024") == pressbox("gold LAKE") == 0
    (tmp_path / "warehouse.json").write_text(
        json.dumps({"path": f"{tmp_path}/out/{{table}}"})
    )
    assert (
        pressbox(f"publish LAKE --format orc --options {tmp_path}/warehouse.json") == 0
    )
    assert (
        spark.read.orc(f"{tmp_path}/out/fact_play").count()
        == lake.table("silver", "pbp_clean").read().count()
        > 0
    )


def test_stream_processes_available_files(spark, pressbox, lake, landings, tmp_path):
    (tmp_path / "rosters").mkdir()
    shutil.copy(f"{landings['sf0.001']}/rosters.parquet", tmp_path / "rosters")
    assert pressbox(f"stream rosters_live --feeds {tmp_path} LAKE") == 0
    assert lake.table("silver", "rosters_live").read().count() > 0
