"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from pressbox.operators.joins import join_lookup
from pressbox.sources.scratch import release_materialized, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges that a task processes at a time. A batch has 10,000 rows by default.
BATCHES_PER_BLOCK = 25


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges (``left``, ``right``, both string or both numeric).

    A component is identified by one of its nodes. Nodes that only have self-loops are omitted.

    In each iteration, tasks find the local components of each block of edges, and every node is assigned
    to the lowest-hash node it is connected to in any block. The edges are then contracted to those groups,
    until none remain. Both chains and stars shrink by at least a constant factor, so the iteration count
    is logarithmic in the graph size, and a node's neighbours are never collected into a single task.
    """
    edges = materialize(
        edges.select("left", "right").where(col("left") != col("right"))
    )
    assignment_levels = []
    for seed in count():
        assignment_levels.append(materialize(_assign_min_hash_components(edges, seed)))
        edges, previous_edges = (
            materialize(_contract_edges(edges, assignment_levels[-1])),
            edges,
        )
        release_materialized(previous_edges)
        if edges.isEmpty():
            break

    labels = assignment_levels.pop()
    for assignments in reversed(assignment_levels):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        joined = join_lookup(assignments, parent_labels, ["component"])
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _assign_min_hash_components(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["left"].dataType.simpleString()
    hashed = edges.withColumns(
        {f"{side}_hash": xxhash64(lit(seed), side) for side in ("left", "right")}
    )
    candidates = hashed.mapInArrow(
        _emit_component_candidates,
        f"node {node_type}, hash long, component {node_type}",
    )
    return candidates.groupBy("node").agg(
        min_by("component", "hash").alias("component")
    )


def _emit_component_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, BATCHES_PER_BLOCK)):
        encoded = pa.concat_arrays(
            [batch[side] for side in ("left", "right") for batch in block]
        ).dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate(
            [batch[side] for side in ("left_hash", "right_hash") for batch in block]
        )
        hash_order = np.argsort(hashes)
        roots = hash_order[
            find_component_roots(
                *np.split(np.argsort(hash_order)[codes], 2), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "hash": hashes[roots],
                "component": nodes.take(roots),
            }
        )


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = join_lookup(
            edges, assignments.toDF(side, f"{side}_group"), [side], "inner"
        )
    group_cols = "left_group", "right_group"
    cross_edges = edges.where(col("left_group") != col("right_group"))
    return cross_edges.select(
        least(*group_cols).alias("left"), greatest(*group_cols).alias("right")
    ).distinct()
