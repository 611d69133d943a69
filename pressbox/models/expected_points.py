"""Expected points of a drive by down, distance and field position.

Drives are modeled as a Markov chain over these states. The value of a drive's final play is the points it
scored, and that of any other play is the value of the next state. A state's value is the mean over its plays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from pressbox.datasets.pbp import DRIVE_PLAY_TYPES, read_landed_plays, get_play_slice_id
from pressbox.datasets.schedules import GAME_KEY
from pressbox.operators.columns import drop_nulls
from pressbox.operators.equations import solve_mean_equations
from pressbox.operators.windows import SlicedWindow

STATE_COLUMNS = ["down", "ydstogo", "yardline_100"]
NEXT_STATE_COLUMNS = [f"next_{name}" for name in STATE_COLUMNS]
TOUCHDOWN_POINTS = 7
FIELD_GOAL_POINTS = 3
# The solver iterates until the error in every state value is at most this.
CONVERGENCE_TOLERANCE = 1e-8


def count_state_transitions(
    plays: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count plays and sum drive-ending points for each pair of state and next state.

    The next state is null for a drive's final play. ``group_cols`` adds extra grouping columns.
    """
    drive_plays = drop_nulls(plays, "drive", *STATE_COLUMNS).where(
        col("play_type").isin(*DRIVE_PLAY_TYPES)
    )
    is_made_field_goal = (col("play_type") == "field_goal") & (
        col("kick_result") == "made"
    )
    points = (
        when(col("touchdown"), TOUCHDOWN_POINTS)
        .when(is_made_field_goal, FIELD_GOAL_POINTS)
        .otherwise(0)
    )
    drive_window = SlicedWindow((*GAME_KEY, "drive"), ["play_id"])
    with_next_state = drive_window.lead(
        drive_window.cut(
            drive_plays.withColumn("points", points), by=get_play_slice_id()
        ),
        struct(*STATE_COLUMNS),
        "next",
    )
    by_transition = with_next_state.groupBy(
        *group_cols,
        *STATE_COLUMNS,
        *(
            col("next")[name].alias(alias)
            for name, alias in zip(STATE_COLUMNS, NEXT_STATE_COLUMNS)
        ),
    )
    terminal_points = when(isnull("next"), col("points")).otherwise(0)
    return by_transition.agg(
        count("*").alias("plays"), F.sum(terminal_points).alias("points")
    )


def expected_points(transitions: DataFrame) -> DataFrame:
    """Compute each state's play count and expected points from the output of ``count_state_transitions``."""
    next_state = struct(
        *(
            col(name).alias(field)
            for name, field in zip(NEXT_STATE_COLUMNS, STATE_COLUMNS)
        )
    )
    terms = transitions.select(
        struct(*STATE_COLUMNS).alias("node"),
        when(col(NEXT_STATE_COLUMNS[0]).isNotNull(), next_state).alias("source"),
        col("plays").alias("weight"),
        col("points").alias("constant"),
    )
    solution = solve_mean_equations(terms, CONVERGENCE_TOLERANCE)
    return solution.select(
        "node.*", col("weight").alias("plays"), col("value").alias("expected_points")
    )


def drive_expected_points(spark: SparkSession, landing: str) -> DataFrame:
    """Compute expected points for every state observed in the plays of any season."""
    return expected_points(count_state_transitions(read_landed_plays(spark, landing)))
