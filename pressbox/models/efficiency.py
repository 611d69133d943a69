"""Expected points added (EPA): a drive's expected points after a play minus its expected points before it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pressbox.datasets.pbp import read_landed_plays
from pressbox.datasets.schedules import TEAM_KEY
from pressbox.functions.values import code
from pressbox.models.expected_points import (
    NEXT_STATE_COLUMNS,
    STATE_COLUMNS,
    count_state_transitions,
    expected_points,
)
from pressbox.operators.columns import drop_nulls
from pressbox.operators.joins import join_lookup
from pressbox.sources.scratch import materialize

OFFENSE_KEY = (*TEAM_KEY, "play_type")


def compute_expected_points_added(plays: DataFrame) -> DataFrame:
    """Compute total and per-play EPA by season, team and play type.

    The plays are scanned once: both the state values and the team totals are derived from transition counts.
    """
    transitions = materialize(
        count_state_transitions(plays.withColumn("team", code("posteam")), OFFENSE_KEY)
    )
    agg_exprs = F.sum("plays").alias("plays"), F.sum("points").alias("points")
    state_values = materialize(
        expected_points(
            transitions.groupBy(*STATE_COLUMNS, *NEXT_STATE_COLUMNS).agg(*agg_exprs)
        ).drop("plays")
    )

    with_ep_before = join_lookup(
        drop_nulls(transitions, "team"),
        state_values.toDF(*STATE_COLUMNS, "worth_before"),
        STATE_COLUMNS,
    )
    with_ep_after = join_lookup(
        with_ep_before,
        state_values.toDF(*NEXT_STATE_COLUMNS, "worth_after"),
        NEXT_STATE_COLUMNS,
    ).fillna(0.0, ["worth_after"])
    total_epa = F.sum(
        col("points") + col("plays") * (col("worth_after") - col("worth_before"))
    )
    return with_ep_after.groupBy(*OFFENSE_KEY).agg(
        F.sum("plays").alias("plays"),
        total_epa.alias("points_added"),
        (total_epa / F.sum("plays")).alias("added_per_play"),
    )


def team_play_efficiency(spark: SparkSession, landing: str) -> DataFrame:
    """Compute each offense's EPA on passes, runs and kicks."""
    return compute_expected_points_added(read_landed_plays(spark, landing))
