"""Support for efficient iterative joins: edges are prepared once, and many steps run in one Spark job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, pmod

from pressbox.operators.joins import join_lookup
from pressbox.runtime import session_settings
from pressbox.sources.scratch import materialize

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
# The maximum edges per source and salt, and the minimum number of edges that justifies a separate partition.
EDGES_PER_SALT = 100_000
EDGES_PER_PARTITION = 20_000
# Keep planning fast for deep plans. Without whole-stage codegen, a step's code is compiled once and reused by all steps.
LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
}


class SaltedEdges:
    """Edges that are joined to the state of their ``source`` in every iteration. The state has one row per ``node``.

    The edges are materialized once, with a salt that splits high-degree sources. Every step is therefore
    balanced by construction and does not need adaptive execution, which would replan after each shuffle.

    If a node has several state rows, ``along`` lists the additional join keys that select one of them.
    """

    def __init__(
        self,
        edges: DataFrame,
        links_per_salt: int = EDGES_PER_SALT,
        along: Sequence[str] = (),
    ):
        self.along = along
        salt_counts = edges.groupBy("source").agg(
            ceil(count("*") / links_per_salt).cast("int").alias("salts")
        )
        salted = join_lookup(edges, salt_counts.where("salts > 1"), ["source"]).fillna(
            1, ["salts"]
        )
        self.table = materialize(
            salted.withColumn("salt", pmod(F.hash(*edges.columns), "salts"))
        )
        edge_count, self.is_salted = self.table.selectExpr(
            "count(*)", "any(salts > 1)"
        ).first()
        max_partitions = int(edges.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        self.partitions = min(
            max_partitions, max(2, math.ceil(edge_count / EDGES_PER_PARTITION))
        )

    def meet(self, state: DataFrame, *columns: str) -> DataFrame:
        """Join each edge to the given state columns of its source. The state must include each node's ``salts``."""
        # Without salting, the state keeps the previous step's partitioning and is not shuffled again.
        join_keys = {"source": "node"} | (
            {"salt": "explode(sequence(0, salts - 1))"} if self.is_salted else {}
        )
        source_state = state.selectExpr(
            *(f"{expr} AS {name}" for name, expr in join_keys.items()),
            *self.along,
            *columns,
        )
        return self.table.join(
            source_state.hint("shuffle_hash"), [*join_keys, *self.along]
        )

    def run(self, state: DataFrame) -> DataFrame:
        """Materialize the state. Its pending steps run as one Spark job and reuse a single shuffle of the edges."""
        shuffle_conf = {
            SHUFFLE_PARTITIONS: str(self.partitions),
            SHUFFLE_BY_ALL_KEYS: "true" if self.is_salted else "false",
        }
        with session_settings(state.sparkSession, LOOP_SETTINGS | shuffle_conf):
            return materialize(state)
