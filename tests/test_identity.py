"""Test identity resolution against brute-force reference implementations."""

import pytest

from pressbox.identity.matching import (
    build_id_crosswalk,
    match_prospects,
    player_identity_clusters,
    prospect_roster_match,
)
from pressbox.identity.standardize import player_id_standardize, team_code_standardize
from tests.brute_force import clusters, edit_distance
from tests.support import sql_rows, to_sorted_tuples

parametrize_tables = pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])


@parametrize_tables
def test_clusters_include_transitive_links(spark, landings, tables):
    edges = []
    for link in sql_rows(
        "SELECT from_source, from_id, to_source, to_id FROM player_id_links",
        landings[tables],
    ):
        if endpoints := [
            endpoint for endpoint in (link[:2], link[2:]) if None not in endpoint
        ]:
            edges.append((endpoints[0], endpoints[-1]))
    expected = [
        (*node, *nodes[0], len(nodes), sum(source == "gsis" for source, _ in nodes))
        for nodes in clusters(edges)
        for node in nodes
    ]
    assert to_sorted_tuples(
        player_identity_clusters(spark, landings[tables])
    ) == sorted(expected)


def test_composite_ids_with_same_concatenation_do_not_collide(spark):
    schema = "from_source string, from_id string, to_source string, to_id string"
    links = spark.createDataFrame(
        [("a", "bc", "gsis", "1"), ("ab", "c", "gsis", "2")], schema
    )
    assert to_sorted_tuples(
        build_id_crosswalk(links).select("cluster_size", "roster_ids").distinct()
    ) == [(2, 1)]


@parametrize_tables
def test_prospects_match_closest_name_with_same_birth_date(spark, landings, tables):
    prospects = sql_rows(
        """SELECT scout_id, last(birth_date ORDER BY record_id), last(trim(player_name, ' ') ORDER BY record_id)
        FROM combine_results WHERE scout_id IS NOT NULL GROUP BY ALL""",
        landings[tables],
    )
    players = sql_rows(
        "SELECT DISTINCT gsis_id, birth_date, trim(full_name, ' ') FROM rosters WHERE gsis_id IS NOT NULL",
        landings[tables],
    )
    expected = []
    for scout_id, birth_date, name in prospects:
        candidates = [
            (gsis_id, roster_name)
            for gsis_id, roster_birth_date, roster_name in players
            if birth_date and roster_birth_date == birth_date and name and roster_name
        ]
        distances = (
            (edit_distance(name.lower(), roster_name.lower()), gsis_id)
            for gsis_id, roster_name in candidates
        )
        matches = [match for match in distances if match[0] <= 2]
        min_distance, best_match_id = min(matches, default=(None, None))
        expected.append(
            (
                scout_id,
                best_match_id,
                min_distance,
                len({gsis_id for _, gsis_id in matches}),
            )
        )
    assert to_sorted_tuples(prospect_roster_match(spark, landings[tables])) == expected


def test_counts_candidates_with_identical_names_without_join_explosion(spark):
    # The name and birth date are fictional.
    birth_date_expr = "DATE '2000-01-01' AS birth_date"
    same_name_df = spark.range(100_000).selectExpr(
        "string(id) AS gsis_id", birth_date_expr, "'Pat Doe' AS full_name"
    )
    spellings = ("Pat Doe", "Pat Do", "Pat Doe7")
    name_variants_df = spark.sql(
        f"SELECT 'x', {birth_date_expr}, explode(array{spellings})"
    )
    prospects = spark.range(100).selectExpr(
        "id AS scout_id", birth_date_expr, "'Pat Doe' || id AS player_name"
    )

    candidates = [("0", "Pat Doe"), *(("x", name) for name in spellings)]
    best_matches = [
        min(
            (edit_distance(f"Pat Doe{n}", name), gsis_id)
            for gsis_id, name in candidates
        )
        for n in range(100)
    ]
    expected = [
        (n, gsis_id, distance, 100_001)
        for n, (distance, gsis_id) in enumerate(best_matches)
    ]
    assert (
        to_sorted_tuples(
            match_prospects(prospects, same_name_df.union(name_variants_df))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (player_id_standardize, "weekly_stats_standardized"),
        (team_code_standardize, "game_teams_standardized"),
    ],
)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_writes_only_seasons_that_pass_validation(
    spark, lake, landings, job, table, tables
):
    season_results = to_sorted_tuples(
        job(spark, landings[tables], lake.root)
        .select("season", "season_passed")
        .distinct()
    )
    assert lake.table("silver", table).seasons() == [
        season for season, passed in season_results if passed
    ]
