"""Test ratings against dense reference solutions, and ML models by their error on the holdout season."""

import os
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pressbox.datasets.pbp import latest_plays
from pressbox.models.archetypes import (
    FEATURE_COLUMNS,
    assign_archetypes,
    prospect_archetypes,
)
from pressbox.models.efficiency import team_play_efficiency
from pressbox.models.elo import compute_elo_history, team_elo_ratings
from pressbox.models.expected_points import (
    drive_expected_points,
    count_state_transitions,
    expected_points,
)
from pressbox.models.forecast import (
    fantasy_points_forecast,
    build_forecast_examples,
    build_forecast_model,
)
from pressbox.models.probabilities import (
    build_pass_examples,
    build_pass_model,
    pass_probability_model,
    win_probability_model,
)
from pressbox.models.strength import compute_strength_ratings, team_strength_ratings
from pressbox.operators.equations import solve_mean_equations
from pressbox.operators.iteration import SaltedEdges
from pressbox.runtime import run_concurrently
from pressbox.sources.landing import read_landed
from pressbox.sources.scratch import get_shared_folder
from tests import brute_force
from tests.support import sql_rows, to_sorted_tuples

parametrize_tables = pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])
TEAM_GAMES_SQL = "SELECT season, week, team, opponent, points_for::BIGINT - points_against FROM sides"
TRANSITIONS_SQL = """SELECT concat_ws(' ', down, ydstogo, yardline_100) AS state,
        lead(state) OVER (PARTITION BY season, game_id, drive ORDER BY play_id) AS successor,
        CASE WHEN successor IS NOT NULL THEN 0 WHEN touchdown THEN 7
            WHEN play_type = 'field_goal' AND kick_result = 'made' THEN 3 ELSE 0 END,
        season, trim(posteam, ' '), play_type
    FROM plays WHERE play_type IN ('pass', 'run', 'punt', 'field_goal')
        AND list_count([drive, down, ydstogo, yardline_100]) = 4"""
POINTS_SCHEMA = "season int, stats_id string, week int, fantasy_points double"
# 2022 and 2024 are single-game seasons. 2023 covers the edge cases: a tie, a same-week rematch,
# a disconnected pair of teams and a game with a null week.
GAMES = [
    (2022, 1, "A", "B", 7, 0),
    (2023, 1, "A", "B", 3, 3),
    (2023, 1, "B", "A", 20, 3),
    (2023, 1, "A", "C", 9, 0),
    (2023, 2, "B", "C", 0, 14),
    (2023, 2**40, "X", "Y", 1, 0),
    (2023, None, "X", "Y", 0, 6),
    (2024, 1, "C", "A", 3, 0),
]


def on_all_tables_at_once(check):
    """Like ``parametrize_tables``, but run the cases concurrently, since a solver's many small steps leave most cores idle."""

    def test(spark, landings):
        run_concurrently(
            spark,
            lambda tables: check(spark.newSession(), landings[tables]),
            ["sf0.01", "odd", "empty"],
        )

    return test


@pytest.fixture
def results(spark):
    schema = "season int, week bigint, home_team string, away_team string, home_score int, away_score int"
    return spark.createDataFrame(GAMES, schema)


def assert_strength_ratings(actual_df: DataFrame, team_games: list[tuple]) -> None:
    terms = [
        ((season, team), (season, opponent), margin)
        for season, _, team, opponent, margin in team_games
    ]
    ratings = brute_force.solve_linear_system(terms, extra_diagonal=2)
    rows = to_sorted_tuples(actual_df)
    assert [row[:2] for row in rows] == sorted(ratings)
    for season, team, *metrics in rows:
        games = [
            (margin, ratings[opponent_key])
            for team_key, opponent_key, margin in terms
            if team_key == (season, team)
        ]
        mean_margin, mean_opponent_rating = np.mean(games, axis=0)
        assert metrics == pytest.approx(
            [len(games), mean_margin, ratings[season, team], mean_opponent_rating],
            rel=0,
            abs=1e-6,
        )


def assert_elo_history(actual_df: DataFrame, team_games: list[tuple]) -> None:
    expected = brute_force.elo(game for game in team_games if game[1] is not None)
    rows = to_sorted_tuples(actual_df)
    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    assert [row[4:] for row in rows] == [
        pytest.approx(row[4:], rel=1e-12) for row in expected
    ]


@on_all_tables_at_once
def test_strength_ratings_match_dense_solution(spark, landing):
    assert_strength_ratings(
        team_strength_ratings(spark, landing), sql_rows(TEAM_GAMES_SQL, landing)
    )


def test_strength_ratings_handle_ties_rematches_and_disconnected_teams(results):
    assert_strength_ratings(
        compute_strength_ratings(results), brute_force.to_team_games(GAMES)
    )


def test_solver_handles_hot_key_in_few_salted_jobs_and_leaves_one_scratch_table(spark):
    terms = [
        (node, source, node % 7)
        for node in range(60)
        for source in (0, (node * 17 + 5) % 60, node // 2)
    ]
    terms_df = spark.createDataFrame(
        terms, "node int, source int, constant int"
    ).withColumn("weight", lit(1))
    initial_table_count = len(os.listdir(get_shared_folder(spark)))
    with patch.object(
        SaltedEdges, "run", autospec=True, side_effect=SaltedEdges.run
    ) as mock_run:
        solution_df = solve_mean_equations(
            terms_df, 1e-9, prior_weight=0.5, links_per_salt=5
        )
    # Plain summation would need ten jobs.
    assert mock_run.call_count <= 3
    assert dict(to_sorted_tuples(solution_df.select("node", "value"))) == pytest.approx(
        brute_force.solve_linear_system(terms, 0.5), abs=1e-9
    )
    assert len(os.listdir(get_shared_folder(spark))) == initial_table_count + 1


@on_all_tables_at_once
def test_elo_ratings_match_sequential_reference(spark, landing):
    assert_elo_history(
        team_elo_ratings(spark, landing), sql_rows(TEAM_GAMES_SQL, landing)
    )


@pytest.mark.parametrize("links_per_salt", [1, 1000])
def test_elo_ratings_are_independent_of_salting(results, links_per_salt):
    assert_elo_history(
        compute_elo_history(results, links_per_salt), brute_force.to_team_games(GAMES)
    )


def test_elo_ratings_when_weekly_opponents_span_multiple_salt_buckets(spark, results):
    games = [(2024, i % 3, "HOT", f"T{i % 20}", i % 5, i % 4) for i in range(90)]
    actual_df = compute_elo_history(
        spark.createDataFrame(games, results.schema), links_per_salt=4
    )
    assert_elo_history(actual_df, brute_force.to_team_games(games))


@on_all_tables_at_once
def test_expected_points_match_dense_solution(spark, landing):
    transitions = [row[:3] for row in sql_rows(TRANSITIONS_SQL, landing)]
    actual = {
        " ".join(map(str, row[:3])): row[3:]
        for row in to_sorted_tuples(drive_expected_points(spark, landing))
    }
    assert {state: plays for state, (plays, _) in actual.items()} == Counter(
        state for state, _, _ in transitions
    )
    assert {state: points for state, (_, points) in actual.items()} == pytest.approx(
        brute_force.solve_linear_system(transitions), abs=1e-7
    )


def make_drive_transitions(spark, drives: list[list[int]], num_touchdowns: int):
    """Build state transitions from drives given as yard lines. The first ``num_touchdowns`` drives end in a touchdown."""
    rows = [
        (drive, play_id, yardline)
        for drive, yardlines in enumerate(drives)
        for play_id, yardline in enumerate(yardlines)
    ]
    plays = spark.createDataFrame(rows, "drive int, play_id int, yardline_100 int")
    constants = (
        "2024 season",
        "'g' game_id",
        "1 down",
        "10 ydstogo",
        "'run' play_type",
        "'' kick_result",
    )
    return count_state_transitions(
        plays.selectExpr("*", f"drive < {num_touchdowns} AS touchdown", *constants)
    )


def test_expected_points_handle_loops_and_long_chains(spark):
    drives = (
        [[50, 50, 20]] + [[50, 20]] * 40 + [[80, 50], [20], [*range(99, 60, -1), 50]]
    )
    plays = [
        (yardline, successor, 7 * (successor is None and drive < 20))
        for drive, yardlines in enumerate(drives)
        for yardline, successor in zip(yardlines, [*yardlines[1:], None])
    ]
    actual_df = expected_points(make_drive_transitions(spark, drives, 20)).select(
        "yardline_100", "expected_points"
    )
    assert dict(to_sorted_tuples(actual_df)) == pytest.approx(
        brute_force.solve_linear_system(plays), abs=1e-7
    )


def test_expected_points_converge_for_very_long_cyclic_drive(spark):
    states = to_sorted_tuples(
        expected_points(make_drive_transitions(spark, [[50, 40] * 20_000, [30]], 1))
    )
    assert [state[2:] for state in states] == [
        (30, 1, 0),
        *((yardline, 20_000, pytest.approx(7)) for yardline in (40, 50)),
    ]


@on_all_tables_at_once
def test_points_added_equal_change_in_expected_points(spark, landing):
    transitions = sql_rows(TRANSITIONS_SQL, landing)
    state_values = brute_force.solve_linear_system([row[:3] for row in transitions])
    points_added = defaultdict(list)
    for state, successor, points, season, team, play_type in transitions:
        if team is not None:
            points_added[season, team, play_type].append(
                points + state_values.get(successor, 0) - state_values[state]
            )
    actual = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(team_play_efficiency(spark, landing))
    }
    assert actual == {
        key: pytest.approx((len(values), sum(values), np.mean(values)), abs=1e-5)
        for key, values in points_added.items()
    }


def get_holdout_and_baseline(
    examples_sql: str, landing: str
) -> tuple[list[tuple], float]:
    """Return the latest season's examples and the mean label of earlier seasons. The label is the last column."""
    rows = sql_rows(examples_sql, landing)
    latest_season = max((row[0] for row in rows), default=None)
    return [row for row in rows if row[0] == latest_season], np.mean(
        [row[-1] for row in rows if row[0] != latest_season] or [0]
    )


def squared_errors(
    scored: list[tuple], baseline_prediction: float
) -> tuple[float, float]:
    """Return the MSE of the model and of a constant baseline. Each row ends with (label, prediction)."""
    labels, predictions = np.array([row[-2:] for row in scored], dtype=float).T
    return np.mean((predictions - labels) ** 2), np.mean(
        (baseline_prediction - labels) ** 2
    )


@pytest.mark.parametrize(
    ("tables", "limit"),
    [("sf0.01", 0.22), ("sf0.1", 0.19), ("odd", 0.25), ("empty", None)],
)
def test_win_probability_on_holdout_season(spark, landings, tables, limit):
    examples, _ = get_holdout_and_baseline(
        """SELECT season, game_id, play_id, points_for > points_against FROM plays JOIN sides USING (season, game_id)
        WHERE trim(posteam, ' ') = team AND points_for <> points_against
            AND list_count([score_differential, game_seconds_remaining, yardline_100]) = 3""",
        landings[tables],
    )
    scored = to_sorted_tuples(win_probability_model(spark, landings[tables]))
    assert [row[:-1] for row in scored] == examples
    assert all(0 <= row[-1] <= 1 for row in scored)
    assert limit is None or squared_errors(scored, 0.5)[0] <= limit


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pass_model_beats_baseline_and_is_saved_with_metrics(
    spark, lake, landings, tables
):
    examples, pass_rate = get_holdout_and_baseline(
        """SELECT season, game_id, play_id, play_type = 'pass' FROM plays WHERE play_type IN ('pass', 'run')
        AND list_count([down, ydstogo, yardline_100, score_differential, game_seconds_remaining]) = 5""",
        landings[tables],
    )
    scored = to_sorted_tuples(
        pass_probability_model(spark, landings[tables], lake.root)
    )
    assert [row[:-1] for row in scored] == examples
    model_mse, baseline_mse = squared_errors(scored, pass_rate)
    assert model_mse <= 0.93 * baseline_mse
    metrics = lake.table("metrics", "pass_probability", None).read().first()
    assert (metrics.mean_squared_error, metrics.baseline_error) == pytest.approx(
        (model_mse, baseline_mse)
    )
    assert (
        LogisticRegressionModel.load(lake.path("models", "pass_probability")).numClasses
        == 2
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline(spark, landings, tables):
    examples, mean = get_holdout_and_baseline(
        """SELECT season, stats_id, week,
            row_number() OVER (PARTITION BY stats_id ORDER BY season, week) - 1 AS earlier, fantasy_points
        FROM weekly_points QUALIFY earlier > 0""",
        landings[tables],
    )
    scored = to_sorted_tuples(fantasy_points_forecast(spark, landings[tables]))
    assert [row[:-1] for row in scored] == examples
    model_mse, baseline_mse = squared_errors(scored, mean)
    assert model_mse**0.5 <= 0.9 * baseline_mse**0.5


def test_forecast_has_no_leakage_from_current_or_future_weeks(spark, lake):
    def run_forecast(later_week_points):
        rows = [
            (2023, player, week, float(week % 3 + len(player)))
            for player in ("a", "bbbb")
            for week in range(9)
        ]
        rows += [
            (2024, "a", 1, 2.0),
            (2024, "a", 2, later_week_points),
            (2024, "a", 3, later_week_points),
        ]
        examples = build_forecast_examples(spark.createDataFrame(rows, POINTS_SCHEMA))
        scored = build_forecast_model().score_latest_season(lake, examples)
        return [
            forecast
            for _, forecast in to_sorted_tuples(scored.select("week", "forecast"))
        ]

    normal_forecasts = run_forecast(1.0)
    outlier_forecasts = run_forecast(1e308)
    assert (
        normal_forecasts[:2] == pytest.approx(outlier_forecasts[:2])
        and np.isfinite(outlier_forecasts).all()
    )


def test_forecast_falls_back_to_running_mean_without_training_seasons(spark, lake):
    points = spark.createDataFrame(
        [(2024, "a", 1, 400.0), (2024, "a", 2, 2.0), (2024, "a", 5, 9.0)], POINTS_SCHEMA
    )
    scored = build_forecast_model().score_latest_season(
        lake, build_forecast_examples(points)
    )
    assert to_sorted_tuples(scored.select("week", "forecast")) == [
        (2, 400.0),
        (5, 201.0),
    ]


@pytest.mark.parametrize("weeks", [2, 4])
def test_forecast_trains_on_constant_labels(spark, lake, weeks):
    rows = [
        (season, "a", week, 3.0) for season in (2023, 2024) for week in range(weeks)
    ]
    scored = build_forecast_model().score_latest_season(
        lake, build_forecast_examples(spark.createDataFrame(rows, POINTS_SCHEMA))
    )
    assert [row.forecast for row in scored.collect()] == pytest.approx([3.0] * weeks)


@pytest.mark.parametrize(
    ("training", "chance"), [("false", 0.5), ("is_pass", 1.0), ("NOT is_pass", 0.0)]
)
def test_classifier_handles_empty_or_single_class_training_data(
    spark, lake, landings, training, chance
):
    examples = build_pass_examples(
        latest_plays(read_landed(spark, landings["sf0.001"], "pbp"))
    )
    latest_season = examples.agg(F.max("season")).first()[0]
    scored = build_pass_model().score_latest_season(
        lake, examples.where(f"season = {latest_season} OR {training}")
    )
    assert to_sorted_tuples(
        scored.agg(F.min("pass_probability"), F.max("pass_probability"))
    ) == [(chance, chance)]


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_archetype_clusters_are_compact_and_distances_are_to_centroids(
    spark, lake, landings, tables
):
    prospects = sql_rows(
        f"""SELECT season, scout_id, {", ".join(FEATURE_COLUMNS)} FROM combine_results WHERE scout_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY season, scout_id ORDER BY record_id DESC) = 1
            AND isfinite({" + ".join(FEATURE_COLUMNS)})""",
        landings[tables],
    )
    actual = to_sorted_tuples(prospect_archetypes(spark, landings[tables], lake.root))
    assert [row[:2] for row in actual] == [row[:2] for row in prospects]
    features = np.array([row[2:] for row in prospects])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, distances = np.array([row[2:] for row in actual]).T
    centroids = {
        label: scaled_features[labels == label].mean(axis=0) for label in range(5)
    }
    assert distances == pytest.approx(
        [
            np.linalg.norm(point - centroids[label])
            for point, label in zip(scaled_features, labels)
        ]
    )
    assert (distances**2).sum() <= 0.3 * (scaled_features**2).sum()
    for label, *center in to_sorted_tuples(
        lake.table("models", "archetypes/centers", None).read()
    ):
        assert center == pytest.approx(centroids[label])


@pytest.mark.parametrize(
    "weights", [[], [0.1], [0.1] * 7, [0.1, 0.1, 300.0], [1e308, -1e308, 1e308]]
)
def test_identical_prospects_share_an_archetype(spark, lake, weights):
    schema = "season int, scout_id string, " + ", ".join(
        f"{name} double" for name in FEATURE_COLUMNS
    )
    prospects = [
        (2024, str(i), weight, 4.7, 0.0, 0.3) for i, weight in enumerate(weights)
    ]
    actual = to_sorted_tuples(
        assign_archetypes(lake, spark.createDataFrame(prospects, schema))
    )
    assert len({archetype for _, _, archetype, _ in actual}) == len(set(weights))
    assert [distance for *_, distance in actual] == pytest.approx([0] * len(weights))
