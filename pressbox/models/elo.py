"""Elo ratings that carry over across weeks and seasons.

All games in a week use the ratings from the start of that week. A team's rating changes by ``K_FACTOR``
times the mean difference between its actual and expected scores.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnull,
    lit,
    pmod,
    signum,
    when,
    xxhash64,
    zeroifnull,
)

from pressbox.datasets.schedules import (
    get_game_results,
    read_landed_games,
    unpivot_team_results,
)
from pressbox.operators.columns import drop_nulls
from pressbox.operators.iteration import EDGES_PER_SALT, SaltedEdges
from pressbox.operators.joins import join_lookup
from pressbox.runtime import union_all
from pressbox.sources.scratch import release_materialized, materialize

INITIAL_RATING = 1500.0
K_FACTOR = 20
# The rating difference at which a team's expected score is ten times its opponent's.
ELO_SCALE = 400
WEEK_KEY = ["season", "week"]
TEAM_WEEK_KEY = ["node", *WEEK_KEY]
ITERATIONS_PER_JOB = 8
# Converged once an iteration changes no rating by more than this, which is close to floating-point rounding error.
CONVERGENCE_TOLERANCE = 1e-9


def compute_elo_history(
    results: DataFrame, links_per_salt: int = EDGES_PER_SALT
) -> DataFrame:
    """Compute each team's rating before and after every week in which it has a result.

    Processing weeks sequentially would take one Spark step per week. Instead, each iteration evaluates all
    weeks in parallel using the previous iteration's ratings, then takes a running sum of each team's rating
    changes (Picard iteration). Every iteration makes at least one more week exact, and the remaining errors
    decay superlinearly because ratings change little within a week. Eight seasons converge in about thirty
    iterations.
    """
    edges = _build_opponent_links(results, links_per_salt)
    update_ratings = _build_update_step(edges)

    team_weeks = edges.table.where("meetings IS NULL AND pile = 0")
    history = team_weeks.select(
        *TEAM_WEEK_KEY, "salts", lit(INITIAL_RATING).alias("rating_before")
    )
    materialized_dfs = []
    num_weeks = history.select(*WEEK_KEY).distinct().count()
    for _ in range(num_weeks // ITERATIONS_PER_JOB + 1):
        for _ in range(ITERATIONS_PER_JOB):
            history = update_ratings(history)
        history = edges.run(history)
        release_materialized(*materialized_dfs)
        materialized_dfs = [history]
        if history.where(
            F.abs(col("rating_before") - col("assumed")) > CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    release_materialized(edges.table)
    return history.select(
        *WEEK_KEY, col("node").alias("team"), "games", "rating_before", "rating_after"
    )


def _build_opponent_links(results: DataFrame, links_per_salt: int) -> SaltedEdges:
    """Build weekly opponent-to-team edges with their game count (``meetings``) and the team's total ``score``.

    A team's opponents in a week are hashed into buckets (``pile``) to limit group size. Each bucket also
    gets a self-edge with null ``meetings``, which supplies the team's own rating.
    """
    team_results = unpivot_team_results(drop_nulls(results, "week"))
    by_matchup = team_results.groupBy(
        *WEEK_KEY, col("team").alias("node"), col("opponent").alias("source")
    )
    score = (signum("margin") + 1) / 2
    matchups = materialize(
        by_matchup.agg(count("*").alias("meetings"), F.sum(score).alias("score"))
    )

    num_buckets = ceil(count("*") / links_per_salt).alias("piles")
    team_weeks = matchups.groupBy(*TEAM_WEEK_KEY).agg(
        F.sum("meetings").alias("games"), num_buckets
    )
    opponent_edges = join_lookup(
        matchups, team_weeks, TEAM_WEEK_KEY, "inner"
    ).withColumn("pile", pmod(xxhash64("source"), "piles"))
    self_edges = team_weeks.selectExpr(
        "*", "node AS source", "explode(sequence(0, piles - 1)) AS pile"
    )
    edges = SaltedEdges(
        union_all([opponent_edges, self_edges]).drop("piles"),
        links_per_salt,
        along=WEEK_KEY,
    )
    release_materialized(matchups)
    return edges


def _build_update_step(edges: SaltedEdges) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one iteration over the full rating history.

    Unless a team has enough edges to require salting, the whole iteration reuses a single shuffle by team.
    """

    def get_self_edge_value(name: str) -> Column:
        return F.max(when(isnull("meetings"), col(name)))

    bucket_key = [*TEAM_WEEK_KEY, "pile"]
    partition_key = bucket_key if edges.is_salted else ["node"]
    previous_estimate = (
        get_self_edge_value("rating_before")
        .over(Window.partitionBy(*bucket_key))
        .alias("assumed")
    )
    expected_score = col("meetings") / (
        1 + 10 ** ((col("rating_before") - col("assumed")) / ELO_SCALE)
    )
    agg_exprs = [
        get_self_edge_value(name).alias(name) for name in ("salts", "games", "assumed")
    ]
    agg_exprs.append(
        (
            K_FACTOR
            * F.sum(col("score") - expected_score)
            / get_self_edge_value("games")
        ).alias("move")
    )
    # These windows have one row per bucket of a team. Only bucket 0 of each week is kept in the output.
    team_window = Window.partitionBy("node")
    frames = {
        "rating_before": team_window.orderBy(*WEEK_KEY, "pile").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "rating_after": team_window.orderBy(*WEEK_KEY),
    }
    ratings = [
        (INITIAL_RATING + zeroifnull(F.sum("move").over(frame))).alias(name)
        for name, frame in frames.items()
    ]

    def update_ratings(history: DataFrame) -> DataFrame:
        joined = edges.meet(history, "rating_before").repartition(
            edges.partitions, *partition_key
        )
        return (
            joined.select("*", previous_estimate)
            .groupBy(*bucket_key)
            .agg(*agg_exprs)
            .select("*", *ratings)
            .where("pile = 0")
        )

    return update_ratings


def team_elo_ratings(spark: SparkSession, landing: str) -> DataFrame:
    """Compute weekly Elo ratings for every team across all seasons."""
    return compute_elo_history(get_game_results(read_landed_games(spark, landing)))
