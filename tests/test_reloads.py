"""Tests that reloading seasons preserves other seasons and creates no duplicates."""

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from pressbox import bronze_to_silver, clean_silver, ingest_bronze, ingest_each_season
from pressbox.datasets import BETTING_LINES, PBP, SCHEDULES
from pressbox.errors import TableLayoutError
from pressbox.plans.bronze import ingest_unvalidated, bronze_table, ingest_text
from pressbox.plans.layouts import silver_weekly_layout
from pressbox.plans.silver import silver_table
from pressbox.quality.rules import PLAY_RULES, pbp_rule_quarantine
from tests.support import data_file_mtimes, to_sorted_tuples

GAME_SCHEMA = "season int, game_id string, week int"
parametrize_partition_order = pytest.mark.parametrize(
    "layout", [("season", "week"), ("week", "season")], ids="_".join
)


@pytest.fixture
def load(spark, lake):
    """Return a function that loads games into bronze and silver."""

    def run(layout, *games, seasons=None):
        dataset = replace(
            SCHEDULES, loader=lambda *_: spark.createDataFrame(list(games), GAME_SCHEMA)
        )
        return bronze_to_silver(lake, dataset, "unused", seasons, partition_by=layout)

    return run


def read_bronze_and_silver(lake):
    bronze_df, silver_df = (
        get_table(lake, SCHEDULES).read() for get_table in (bronze_table, silver_table)
    )
    assert to_sorted_tuples(
        bronze_df.select("season", "game_id", "week")
    ) == to_sorted_tuples(silver_df.select("season", "game_id", "week"))
    return to_sorted_tuples(silver_df.select("season", "game_id", "week"))


@parametrize_partition_order
def test_reload_overwrites_entire_season_and_preserves_others(lake, load, layout):
    load(layout, (2022, "a", 1), (2023, "b", 1), (2024, "c", 1), (2024, "d", None))
    other_season_mtimes = {
        file: mtime
        for file, mtime in data_file_mtimes(lake.root).items()
        if "season=2024" not in file
    }
    bronze_report, _ = load(
        layout, (2023, None, 1), (2024, "c", 2), seasons=[2022, 2023, 2024]
    )
    assert [season_load.status for season_load in bronze_report.loads] == [
        "no_rows",
        "null_key",
        "published",
    ]
    assert read_bronze_and_silver(lake) == [
        (2022, "a", 1),
        (2023, "b", 1),
        (2024, "c", 2),
    ]
    assert other_season_mtimes.items() <= data_file_mtimes(lake.root).items()


@parametrize_partition_order
def test_failed_write_preserves_existing_season(spark, lake, load, layout):
    load(layout, (2024, "a", 1), (2024, "b", 2))
    mtimes_before = data_file_mtimes(lake.root)
    failing_df = spark.createDataFrame([(2024, "a", 3)], GAME_SCHEMA)
    failing_df = failing_df.withColumn(
        "notes", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        ingest_bronze(lake, SCHEDULES, failing_df, partition_by=layout)
    assert data_file_mtimes(lake.root) == mtimes_before


@parametrize_partition_order
def test_seasons_with_different_schemas_share_one_load_timestamp(spark, lake, layout):
    def extract(season):
        return spark.sql(f"SELECT 'g' AS game_id, 1 AS week, 0 AS only_in_{season}")

    ingest_each_season(lake, SCHEDULES, extract, [2023, 2024], partition_by=layout)
    assert clean_silver(lake, SCHEDULES, partition_by=layout).published_seasons == [
        2023,
        2024,
    ]
    assert (
        silver_table(lake, SCHEDULES)
        .read()
        .select("silver_loaded_at")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize(
    ("stored", "asked"),
    [(["week"], ["week"]), ([], []), (["season"], ["week", "season"])],
)
def test_full_table_rebuild_requires_all_existing_seasons(lake, load, stored, asked):
    load(stored, (2023, "a", 1), (2024, "b", 1))
    mtimes_before = data_file_mtimes(lake.root)
    with pytest.raises(TableLayoutError, match="would lose 2023"):
        load(asked, (2024, "b", 2))
    assert data_file_mtimes(lake.root) == mtimes_before
    load(asked, (2023, "a", 3), (2024, "b", 2))
    assert read_bronze_and_silver(lake) == [(2023, "a", 3), (2024, "b", 2)]


def test_weekly_layout_and_rule_quarantine_preserve_other_seasons(spark, lake, land):
    for season in (2023, 2024):
        plays = [
            {
                "season": season,
                "game_id": "g",
                "play_id": down,
                "week": 1.0,
                "down": down,
            }
            for down in (1.0, 5.0)
        ]
        silver_weekly_layout(spark, land(pbp=plays), lake.root)
        pbp_rule_quarantine(spark, land(pbp=plays), lake.root)
    for layer, name, row_count in [
        ("silver", "pbp_by_week", 2),
        ("screened", "pbp", 1),
        ("quarantine", "pbp", 1),
    ]:
        assert to_sorted_tuples(
            lake.table(layer, name).read().groupBy("season").count()
        ) == [(2023, row_count), (2024, row_count)]


def test_reloading_text_file_replaces_its_quarantined_records(lake, tmp_path):
    def load_file(name, week):
        (tmp_path / name).write_text(f"season,game_id,week\n2024,a,1\n2024,b,{week}\n")
        ingest_text(
            lake, SCHEDULES, str(tmp_path / name), "csv", GAME_SCHEMA, multiLine="false"
        )
        return to_sorted_tuples(
            lake.table("quarantine", "schedules_unfit").read().select("raw_text")
        )

    # The non-numeric week values are intentionally malformed.
    assert (
        load_file("one.csv", "first")
        == load_file("one.csv", "first")
        == [("2024,b,first",)]
    )
    assert load_file("two.csv", "second") == [("2024,b,first",), ("2024,b,second",)]
    assert load_file("one.csv", 1) == [("2024,b,second",)]


def test_quarantined_plays_are_excluded_from_silver_without_blocking_season(
    spark, lake, land
):
    base_play = {"game_id": "g", "posteam": "A", "defteam": "B"}
    play_ids_and_downs = [(1.0, 1.0), (1.2, 7.0), (2.0, math.nan), (3.0, 2.0)]
    plays = [
        {**base_play, "play_id": play_id, "down": down}
        for play_id, down in play_ids_and_downs
    ]
    ingest_unvalidated(lake, PBP, PBP.load(spark, land(pbp=[*plays, {"season": 2023}])))
    assert clean_silver(lake, PBP, 2024).loads[0].status == "bad_cast"

    for seasons, expected_outcomes in [
        (None, [("no_rows", 0, 1), ("published", 2, 2)]),
        (2024, [("published", 2, 2)]),
    ]:
        report = clean_silver(lake, PBP, seasons, rules=PLAY_RULES)
        assert [
            (load.status, load.rows, load.quarantined) for load in report.loads
        ] == expected_outcomes
        assert to_sorted_tuples(
            silver_table(lake, PBP).read().select("play_id", "down")
        ) == [(1, 1), (3, 2)]
        quarantine_df = lake.table("quarantine", "pbp").read()
        assert to_sorted_tuples(quarantine_df.select("record_id", "reasons")) == [
            (2, "down"),
            (3, "down"),
            (5, "key"),
        ]


@pytest.mark.parametrize(("keyless", "status"), [(1, "published"), (2, "null_key")])
def test_betting_lines_allow_at_most_ten_percent_null_keys(
    spark, lake, keyless, status
):
    quotes_df = spark.range(10).selectExpr(
        "2024 season", f"if(id < {keyless}, NULL, 'g') game_id", "id quoted_at"
    )
    assert ingest_bronze(lake, BETTING_LINES, quotes_df).loads[0].status == status
