"""Test that gold estimates stay within their error bounds and that only validated tables are published."""

import math
from collections import defaultdict

import pytest

from pressbox.errors import DataQualityError
from pressbox.gold import dimensions, facts
from pressbox.gold.dashboards import (
    QUANTILES,
    approx_key_cardinality,
    approx_yardage_quantiles,
    estimate_distinct_keys,
    build_key_sketches,
    compute_yardage_quantiles,
)
from pressbox.gold.star import (
    STAR_SCHEMA_EXPECTATIONS,
    get_complete_seasons,
    load_star_schema,
    get_star_table,
)
from pressbox.gold.warehouse import Warehouse, gold_warehouse_publish, publish_tables
from pressbox.quality.expectations import Expectations
from pressbox.sources.landing import read_landed
from pressbox.statements import get_job_sql
from tests.support import (
    assert_tables_equal,
    data_file_mtimes,
    run_sql,
    sql_rows,
    to_sorted_tuples,
)

parametrize_tables = pytest.mark.parametrize("tables", ["sf0.1", "odd", "empty"])


@parametrize_tables
def test_cardinality_estimates_are_within_tolerance(spark, landings, tables):
    exact_counts = sql_rows(
        """SELECT scope, measure, count(DISTINCT item) FROM (
            SELECT unnest([season::TEXT, 'all']) AS scope, measure, item FROM (
                SELECT season, 'games' AS measure, game_id AS item FROM pbp
                UNION ALL SELECT season, 'plays', try_cast(trunc(play_id) AS INT) || ' ' || game_id FROM pbp
                UNION ALL SELECT season, 'players',
                    unnest([passer_player_id, receiver_player_id, rusher_player_id, kicker_player_id]) FROM pbp
        )) GROUP BY ALL""",
        landings[tables],
    )
    expected = [
        (scope, measure, pytest.approx(count, rel=0.03, abs=1))
        for scope, measure, count in exact_counts
    ]
    assert to_sorted_tuples(approx_key_cardinality(spark, landings[tables])) == expected


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark, landings):
    pbp = read_landed(spark, landings["sf0.1"], "pbp")
    baseline_df, duplicated_df = (
        estimate_distinct_keys(build_key_sketches(df))
        for df in (pbp.coalesce(1), pbp.union(pbp).repartition(5))
    )
    assert to_sorted_tuples(baseline_df) == to_sorted_tuples(duplicated_df)


def test_cardinality_is_zero_for_season_with_only_null_keys(spark, landings):
    pbp = read_landed(spark, landings["sf0.001"], "pbp")
    null_keys_df = spark.sql("SELECT 2024 AS season").to(pbp.schema)
    assert [
        estimate
        for _, _, estimate in to_sorted_tuples(
            estimate_distinct_keys(build_key_sketches(null_keys_df))
        )
    ] == [0] * 6


@parametrize_tables
def test_quantiles_are_within_rank_error(spark, landings, tables):
    yards_by_group = defaultdict(list)
    for *group, yards in sql_rows(
        """SELECT season, trim(posteam, ' ') AS team, play_type, yards_gained FROM plays
        WHERE play_type IN ('pass', 'run') AND team IS NOT NULL AND yards_gained IS NOT NULL""",
        landings[tables],
    ):
        yards_by_group[tuple(group)].append(yards)
    actual = to_sorted_tuples(approx_yardage_quantiles(spark, landings[tables]))
    assert [row[:4] for row in actual] == [
        (*group, len(gains)) for group, gains in yards_by_group.items()
    ]
    for row, gains in zip(actual, yards_by_group.values()):
        for quantile, estimate in zip(QUANTILES.values(), row[4:]):
            min_rank = math.floor((quantile - 0.005) * len(gains))
            max_rank = math.ceil((quantile + 0.005) * len(gains))
            assert estimate in gains[max(min_rank - 1, 0) : max_rank]


def test_quantiles_are_exact_for_small_groups_and_skip_ineligible_plays(spark):
    rows = [
        (2024, team, "run", yards)
        for team, yards in [(" kc", -(2**31)), ("KC", 3), ("kc ", 2**31 - 1)]
    ]
    rows += [
        (2024, "KC", "run", None),
        (2024, None, "run", 1),
        (2024, "KC", "RUN", 1),
        (2024, "KC", "punt", 1),
    ]
    plays = spark.createDataFrame(
        rows, "season int, posteam string, play_type string, yards_gained int"
    )
    assert to_sorted_tuples(compute_yardage_quantiles(plays)) == [
        (2024, "KC", "run", 3, -(2**31), 3, 2**31 - 1, 2**31 - 1)
    ]


def test_publishes_validated_seasons_and_test_results(spark, lake, landings):
    warehouse = Warehouse("parquet", {"path": lake.path("warehouse", "{table}")})
    results = gold_warehouse_publish(spark, landings["odd"], lake.root)
    assert results.where("severity = 'error' AND NOT passed").count() == 0
    assert_tables_equal(warehouse.read(spark, "test_results"), results)
    assert get_complete_seasons(lake) == [2022, 2024]
    assert_tables_equal(
        warehouse.read(spark, "dim_player"), get_star_table(lake, "dim_player").read()
    )
    for name in STAR_SCHEMA_EXPECTATIONS.keys() - {"dim_player"}:
        job = getattr(facts if name.startswith("fact") else dimensions, f"gold_{name}")
        expected = run_sql(
            f"{get_job_sql(job)} WHERE season IN (2022, 2024)", landings["odd"]
        )
        assert_tables_equal(warehouse.read(spark, name), expected)


def test_publishes_nothing_without_complete_season(spark, lake, landings):
    assert gold_warehouse_publish(spark, landings["empty"], lake.root).isEmpty()
    assert not data_file_mtimes(lake.root)


def test_release_is_atomic_and_overwrites_only_its_seasons(spark, tmp_path):
    def make_tables(season, version, error_expr="NULL"):
        return {
            "games": spark.sql(f"SELECT {season} AS season, {version} AS version"),
            "teams": spark.sql(f"SELECT coalesce({error_expr}, {version}) AS version"),
        }

    warehouse = Warehouse("parquet", {"path": f"{tmp_path}/{{table}}"})
    for season, version in [(2023, 1), (2024, 2), (2024, 3)]:
        warehouse.release(make_tables(season, version), [season])
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.release(
            make_tables(2024, 4, "int(raise_error('made-up failure'))"), [2024]
        )
    assert to_sorted_tuples(warehouse.read(spark, "games")) == [(2023, 1), (2024, 3)]
    assert to_sorted_tuples(warehouse.read(spark, "teams")) == [(3,)]


def make_single_game_feeds(season, *snapshots):
    """Build the schedules, pbp and rosters feeds for a one-game season with a single run by player "p"."""
    game = {"season": season, "game_id": "g"}
    return {
        "schedules": [{**game, "home_team": "A", "away_team": "B"}],
        "pbp": [
            {
                **game,
                "play_id": 1.0,
                "posteam": "A",
                "defteam": "B",
                "rusher_player_id": "p",
            }
        ],
        "rosters": [
            {"season": season, "gsis_id": "p", **snapshot} for snapshot in snapshots
        ],
    }


def test_trade_in_partial_snapshot_reaches_gold_via_pipeline_and_standalone_jobs(
    spark, lake, land
):
    initial_snapshot = {
        "team": "A",
        "position": "RB",
        "full_name": "Pat Example",
        "college": "State",
        "weight": 200.0,
    }
    landing = land(
        **make_single_game_feeds(
            2024, initial_snapshot, {"team": "B", "position": "WR"}
        )
    )
    _, gold = load_star_schema(lake, landing)
    assert to_sorted_tuples(gold["dim_player"].select("team", "full_name")) == [
        ("B", "Pat Example")
    ]
    assert to_sorted_tuples(gold["fact_play"].select("position")) == [("WR",)]
    assert_tables_equal(gold["dim_player"], dimensions.gold_dim_player(spark, landing))
    assert_tables_equal(gold["fact_play"], facts.gold_fact_play(spark, landing))


def test_rebuilds_only_changed_seasons_and_excludes_rejected_rosters(
    lake, land, caplog
):
    load_star_schema(
        lake, land(**make_single_game_feeds(2023, {"team": "A", "position": "RB"}))
    )
    mtimes_before = data_file_mtimes(
        get_star_table(lake, "fact_play").season_path(2023)
    )
    assert load_star_schema(
        lake, land(**make_single_game_feeds(2024, {"team": "B", "position": "RB"}))
    )[0] == [2024]
    assert (
        data_file_mtimes(get_star_table(lake, "fact_play").season_path(2023))
        == mtimes_before
    )

    _, gold = load_star_schema(
        lake, land(**make_single_game_feeds(2024, {"team": "C"}))
    )
    assert to_sorted_tuples(gold["dim_player"].select("team", "seasons")) == [("B", 2)]
    assert load_star_schema(
        lake, land(**make_single_game_feeds(2025, {"team": "C"}))
    ) == ([], {})
    assert "season 2025 kept out of gold: no rosters reached silver" in caplog.messages


def test_extracts_without_ingestion_metadata_reach_gold(spark, lake, land, tmp_path):
    landing = land(**make_single_game_feeds(2024, {"team": "A", "position": "RB"}))
    for name in ("schedules", "pbp", "rosters"):
        df = spark.read.parquet(f"{landing}/{name}.parquet").drop(
            "record_id", "received_at"
        )
        df.union(df).write.parquet(f"{tmp_path}/extracts/{name}")
    _, gold = load_star_schema(lake, f"{tmp_path}/extracts")
    assert_tables_equal(gold["dim_player"], dimensions.gold_dim_player(spark, landing))
    assert_tables_equal(gold["fact_play"], facts.gold_fact_play(spark, landing))


def test_failed_expectation_blocks_publishing_all_tables(spark, lake, tmp_path):
    tables = {
        "teams": spark.createDataFrame([("a",)], "team string"),
        "games": spark.createDataFrame(
            [(1, "a"), (1, "b"), (1, "b"), (None, None), (-1, "a")],
            "id int, team string",
        ),
    }
    expectations = {
        "teams": Expectations(["team"]),
        "games": Expectations(["id"], {"positive": "id > 0"}, ["teams"]),
    }
    with pytest.raises(DataQualityError, match="games.key_unique"):
        publish_tables(
            lake,
            tables,
            [],
            expectations,
            Warehouse("parquet", {"path": f"{tmp_path}/out/{{table}}"}),
        )
    assert not data_file_mtimes(f"{tmp_path}/out")
    failures = lake.table("gold", "test_results", None).read().where("NOT passed")
    assert to_sorted_tuples(
        failures.select("test_name", "severity", "failing_rows")
    ) == [
        ("key_not_null", "error", 1),
        ("key_unique", "error", 2),
        ("known_in_teams", "warning", 2),
        ("positive", "error", 1),
    ]


def test_warehouse_options_require_table_placeholder():
    with pytest.raises(ValueError, match="table"):
        Warehouse("jdbc", {"dbtable": "gold"})
