"""Forecast each player's weekly fantasy points from their prior weeks."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count

from pressbox.datasets.weekly_stats import WEEK_KEY, get_weekly_points
from pressbox.functions.values import clip
from pressbox.models.holdout import SeasonModel
from pressbox.sources.landing import read_landed
from pressbox.sources.scratch import materialize
from pressbox.sources.tables import Lake

# Points are clipped to this range for training so that a single data entry error cannot distort the fit.
VALID_POINTS_RANGE = (-50.0, 150.0)
RECENT_GAMES = 4
SEASON_GAMES = 17


def build_forecast_examples(weekly_points: DataFrame) -> DataFrame:
    """Build one example per player-week, excluding each player's first week.

    Features are averages over prior weeks only, which avoids data leakage. Each window partition holds one
    row per week of a player's career.
    """
    player_window = Window.partitionBy("stats_id").orderBy("season", "week")
    prior_weeks_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    clipped = weekly_points.withColumn(
        "plausible_points", clip(col("fantasy_points"), *VALID_POINTS_RANGE)
    )
    examples = clipped.withColumns(
        {
            "earlier_weeks": count("*").over(prior_weeks_window),
            "earlier_mean": clip(
                avg("fantasy_points").over(prior_weeks_window),
                -sys.float_info.max,
                sys.float_info.max,
            ),
            "career_form": avg("plausible_points").over(prior_weeks_window),
            "season_form": avg("plausible_points").over(
                player_window.rowsBetween(-SEASON_GAMES, -1)
            ),
            "recent_form": avg("plausible_points").over(
                player_window.rowsBetween(-RECENT_GAMES, -1)
            ),
        }
    )
    return examples.where(col("earlier_weeks") > 0)


def build_forecast_model() -> SeasonModel:
    """Build a linear model of long- and short-term averages, with shrinkage terms for small sample sizes."""
    shrinkage = 1 / (col("earlier_weeks") + 1)
    features = [
        *map(col, ("career_form", "season_form", "recent_form")),
        shrinkage,
        shrinkage * col("career_form"),
    ]
    return SeasonModel(
        "fantasy_points",
        "fantasy_points",
        features,
        "forecast",
        untrained=col("earlier_mean"),
        target=col("plausible_points"),
    )


def fantasy_points_forecast(
    spark: SparkSession, landing: str, lake_root: str | None = None
) -> DataFrame:
    """Train on earlier seasons and return forecast and actual points for the latest season."""
    # Materialize to avoid recomputation, since even the latest season's examples depend on every season's rows.
    examples = materialize(
        build_forecast_examples(
            get_weekly_points(read_landed(spark, landing, "weekly_stats"))
        )
    )
    scored = build_forecast_model().score_latest_season(
        Lake.at(spark, lake_root), examples
    )
    return scored.select(*WEEK_KEY, "earlier_weeks", "fantasy_points", "forecast")
