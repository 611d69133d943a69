"""A scalable, join-based solver for sparse linear systems in which each unknown is a weighted mean of others."""

import math
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    zip_with,
)

from pressbox.operators.iteration import EDGES_PER_SALT, SaltedEdges
from pressbox.operators.joins import join_lookup
from pressbox.sources.scratch import release_materialized, materialize

STEPS_PER_JOB = 16
# Decay is considered slow if more than this fraction of the active random walks survives a job.
SLOW_DECAY_THRESHOLD = 0.1
# With faster decay, extrapolation must beat the plain sum's residual by this factor. On a long chain it
# moves part of the residual back to the start, which costs more jobs than a small improvement saves.
MIN_IMPROVEMENT_FACTOR = 100


def solve_mean_equations(
    terms: DataFrame,
    max_error: float,
    prior_weight: float = 0,
    links_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Solve for each node within ``max_error``, given terms of ``node``, ``source``, ``weight`` and ``constant``.

    For every node, value * (sum of its weights + ``prior_weight``) equals the sum over its terms of
    constant + weight * the source's value. A null source has the value 0. Returns ``node``, its total
    ``weight`` and ``constant``, and ``value``.

    Viewed as a random walk from node to source, every walk must be able to terminate, at a null source or
    through the prior.

    Each job propagates the residual through the terms several times and adds the passes to the values. When
    walks decay slowly, or when the improvement is large, the passes are instead combined to minimize the residual,
    which is restarted GMRES (Saad and Schultz, 1986). The walks' survival probability is propagated as well,
    since it bounds the error that a given residual can cause.
    """
    terms = materialize(terms)
    totals = terms.groupBy("node").agg(
        F.sum("weight").alias("weight"), F.sum("constant").alias("constant")
    )
    total_weight = col("weight") + float(prior_weight)
    nodes = materialize(
        totals.withColumns(
            {"number": monotonically_increasing_id(), "mass": total_weight}
        )
    )
    edges = SaltedEdges(_build_indexed_edges(terms, nodes), links_per_salt)

    initial = nodes.selectExpr(
        "number AS node",
        "mass",
        "constant / mass AS base",
        "0D AS value",
        "1D AS under_way",
    )
    state = initial.join(
        edges.table.where("share IS NULL").select("node", "salts"), "node"
    )
    state, checkpoint, survival_prob, mean_steps = (
        state.withColumn("residual", col("base")),
        terms,
        1.0,
        math.inf,
    )
    is_first_extrapolation = True

    def has_converged(residual: float) -> bool:
        return not residual or residual * mean_steps <= max_error

    for job_number in count(1):
        passes = _propagate(edges, state, "residual", STEPS_PER_JOB)
        checkpoint, stale = (
            edges.run(
                passes.join(state.select("node", "mass", "base", "value"), "node")
            ),
            checkpoint,
        )
        release_materialized(stale)

        state = _apply_extrapolation(checkpoint, np.ones(STEPS_PER_JOB))
        previous_survival_prob = survival_prob
        survival_prob, residual = _convergence_metrics(checkpoint)
        if survival_prob < 1:
            mean_steps = min(
                mean_steps, job_number * STEPS_PER_JOB / (1 - survival_prob)
            )
        if has_converged(residual):
            break
        decay = (
            survival_prob / previous_survival_prob if previous_survival_prob else 0.0
        )
        if decay <= SLOW_DECAY_THRESHOLD and has_converged(residual * decay):
            continue

        extrapolated = _apply_extrapolation(
            checkpoint, _fit_extrapolation_coefficients(checkpoint)
        )
        _, extrapolated_residual = _convergence_metrics(extrapolated)
        if (
            decay > SLOW_DECAY_THRESHOLD
            or extrapolated_residual * MIN_IMPROVEMENT_FACTOR < residual
        ):
            state = extrapolated
            if has_converged(extrapolated_residual):
                break
            if is_first_extrapolation:
                # Rounding error is proportional to the residual, so it only matters in the first extrapolation.
                state = _with_exact_residual(edges, state)
                is_first_extrapolation = False

    solution = nodes.join(state.select(col("node").alias("number"), "value"), "number")
    solution = materialize(solution.select("node", "weight", "constant", "value"))
    release_materialized(nodes, edges.table, checkpoint)
    return solution


def _build_indexed_edges(terms: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges between numeric node ids, with each term's normalized weight as ``share``.

    Each node also gets a self-loop with a null ``share``, which carries its own state forward.
    """
    indexed = join_lookup(
        terms, nodes.select("node", "number", "mass"), ["node"], "inner"
    )
    indexed = join_lookup(
        indexed,
        nodes.selectExpr("node AS source", "number AS source_number"),
        ["source"],
        "inner",
    )
    weighted_edges = indexed.selectExpr(
        "number AS node", "source_number AS source", "weight / mass AS share"
    )
    return weighted_edges.union(nodes.selectExpr("number", "number", "NULL"))


def _propagate(
    edges: SaltedEdges, state: DataFrame, column: str, steps: int
) -> DataFrame:
    """Propagate a column along the edges. ``residual`` holds the final result and ``passes`` all earlier values."""
    agg_exprs = [
        expr(f"first(if(share IS NULL, {name}, NULL), true) AS {name}")
        for name in ("salts", "passes")
    ]
    agg_exprs += [
        expr(f"coalesce(sum(share * {name}), 0) AS {name}")
        for name in ("under_way", "residual")
    ]
    state = state.selectExpr(
        "node", "salts", "under_way", f"{column} AS residual", "array() AS passes"
    )
    for _ in range(steps):
        messages = edges.meet(
            state, "under_way", "residual", "passes || array(residual) AS passes"
        )
        state = messages.groupBy("node").agg(*agg_exprs)
    return state


def _with_exact_residual(edges: SaltedEdges, state: DataFrame) -> DataFrame:
    means = _propagate(edges, state, "value", 1).select(
        "node", col("residual").alias("mean")
    )
    return state.join(means, "node").withColumn("residual", expr("base + mean - value"))


def _convergence_metrics(state: DataFrame) -> tuple[float, float]:
    """Return the maximum walk survival probability and the maximum absolute residual."""
    survival_prob, residual = state.agg(
        F.max("under_way"), F.max(F.abs("residual"))
    ).first()
    return survival_prob or 0.0, residual or 0.0


def _apply_extrapolation(state: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Add the linear combination of ``passes`` to ``value``, and update ``residual`` to match."""

    def weighted_sum(array_expr: str, weights: np.ndarray) -> Column:
        weighted = zip_with(
            expr(array_expr), lit(weights.tolist()), lambda term, weight: term * weight
        )
        return aggregate(weighted, lit(0.0), lambda acc, term: acc + term)

    # Applying a pass subtracts it from the residual and adds the next pass.
    residual = weighted_sum(
        "passes || array(residual)", -np.diff([1, *coefficients, 0])
    )
    return state.withColumns(
        {
            "value": col("value") + weighted_sum("passes", coefficients),
            "residual": residual,
        }
    )


def _fit_extrapolation_coefficients(state: DataFrame) -> np.ndarray:
    """Fit the coefficients that minimize the residual by least squares, weighting nodes by ``mass``.

    Directions that are lost to rounding error keep the default coefficient of 1.
    """
    # Compute the residual reduction of each pass, followed by the residual itself.
    history = state.withColumn("passes", expr("passes || array(residual)"))
    gains = history.selectExpr(
        "mass",
        "transform(passes, (one, at) -> one - zeroifnull(get(passes, at + 1))) AS gains",
    )
    inner_products = (
        expr(f"sum(mass * gain * gains[{step}])") for step in range(STEPS_PER_JOB)
    )
    exploded = gains.selectExpr("*", "posexplode(gains) AS (step, gain)")
    gram = np.array(sorted(exploded.groupBy("step").agg(*inner_products).collect()))[
        :, 1:
    ]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    return (
        1
        + np.linalg.lstsq(
            gram[:-1] / scale / scale[:, None], gram[-1] / scale, rcond=1e-14
        )[0]
        / scale
    )
