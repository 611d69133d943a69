"""Pre-play probability models: the offense's win probability and its pass probability."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, coalesce, col, lit, rint, sqrt, when

from pressbox.datasets.pbp import PLAY_KEY, SNAP_PLAY_TYPES, read_landed_plays
from pressbox.datasets.schedules import (
    GAME_KEY,
    get_game_results,
    read_landed_games,
    unpivot_team_results,
)
from pressbox.functions.values import clip, code
from pressbox.models.holdout import SeasonModel
from pressbox.operators.columns import drop_nulls
from pressbox.operators.joins import join_lookup
from pressbox.sources.tables import Lake

GAME_SECONDS = 3600
# Game situation columns and the range each is clipped to, so that invalid values cannot distort a fit.
SITUATION_BOUNDS = {
    "down": (1, 4),
    "ydstogo": (1, 30),
    "yardline_100": (1, 99),
    "score_differential": (-50, 50),
    "game_seconds_remaining": (0, GAME_SECONDS),
}


def _bucketize_situation() -> list[Column]:
    """Clip and bucket the situation columns so that many plays share the same feature values.

    Field position uses five-yard buckets. Clock buckets shrink from two minutes at kickoff to one
    second at the end of the game.
    """
    down, distance, yardline, lead, seconds = (
        clip(col(name), *bounds) for name, bounds in SITUATION_BOUNDS.items()
    )
    return [down, distance, ceil(yardline / 5) * 5, lead, rint(sqrt(seconds)) ** 2]


def build_win_examples(plays: DataFrame, results: DataFrame) -> DataFrame:
    """Label plays with whether the offense won, excluding tied games and null score, clock or field position."""
    decided_games = unpivot_team_results(results).where(col("margin") != 0)
    team_outcomes = decided_games.select(
        *GAME_KEY, "team", "is_home", (col("margin") > 0).alias("won")
    )
    valid_plays = drop_nulls(
        plays, "posteam", "score_differential", "game_seconds_remaining", "yardline_100"
    )
    offense_plays = valid_plays.select(
        *PLAY_KEY, code("posteam").alias("team"), *SITUATION_BOUNDS
    )
    return join_lookup(offense_plays, team_outcomes, (*GAME_KEY, "team"), "inner").drop(
        "team"
    )


def build_win_model() -> SeasonModel:
    """Build the win probability model.

    Scores behave like a random walk, so each advantage is scaled by the square root of the time remaining.
    """
    down, distance, yardline, lead, seconds = _bucketize_situation()
    time_scale = sqrt(seconds / GAME_SECONDS + 0.01)
    possession_terms = [
        50 - yardline,
        2 - coalesce(down, lit(2)),
        10 - coalesce(distance, lit(10)),
    ]
    home_advantage = when(col("is_home"), time_scale).otherwise(-time_scale)
    features = [
        lead / time_scale,
        *(term / time_scale for term in possession_terms),
        down.isNull(),
        home_advantage,
    ]
    return SeasonModel(
        "win_probability", "won", features, "win_probability", untrained=lit(0.5)
    )


def build_pass_examples(plays: DataFrame) -> DataFrame:
    """Return the pass and run plays with no null situation columns, labeled with ``is_pass``."""
    snaps = drop_nulls(plays, *SITUATION_BOUNDS).where(
        col("play_type").isin(*SNAP_PLAY_TYPES)
    )
    return snaps.select(
        *PLAY_KEY, *SITUATION_BOUNDS, (col("play_type") == "pass").alias("is_pass")
    )


def build_pass_model() -> SeasonModel:
    """Build the pass probability model.

    Teams tend to pass on later downs, in long yardage and when trailing late, and to run near the goal line.
    """
    down, distance, yardline, lead, seconds = _bucketize_situation()
    game_progress = 0.5 - seconds / GAME_SECONDS
    features = [
        down == 2,
        down == 3,
        down == 4,
        distance,
        yardline <= 10,
        lead,
        lead * game_progress,
    ]
    return SeasonModel(
        "pass_probability", "is_pass", features, "pass_probability", untrained=lit(0.5)
    )


def win_probability_model(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Train the win probability model on earlier seasons and score the plays of the latest season."""
    examples = build_win_examples(
        read_landed_plays(spark, landing),
        get_game_results(read_landed_games(spark, landing)),
    )
    scored = build_win_model().score_latest_season(Lake.at(spark, lake_root), examples)
    return scored.select(*PLAY_KEY, "won", "win_probability")


def pass_probability_model(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Train the pass probability model on earlier seasons and score the plays of the latest season."""
    examples = build_pass_examples(read_landed_plays(spark, landing))
    scored = build_pass_model().score_latest_season(Lake.at(spark, lake_root), examples)
    return scored.select(*PLAY_KEY, "is_pass", "pass_probability")
