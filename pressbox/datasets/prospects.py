"""Prospect feeds: combine results and draft picks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import code, finite_or_null, height_inches
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import deduplicate_latest, deduplicate_most_complete

PROSPECT_KEY = ("season", "scout_id")
MEASUREMENT_COLUMNS = ("weight", "forty", "vertical", "broad_jump", "bench")


def clean_combine_results(bronze: DataFrame) -> DataFrame:
    """Return each prospect's most complete workout, with height converted to inches.

    Completeness is the number of finite measurements. Ties go to the latest record.
    """
    sanitized_df = transform_columns(
        drop_nulls(bronze, "scout_id"), finite_or_null, *MEASUREMENT_COLUMNS
    )
    workouts = deduplicate_most_complete(
        sanitized_df, PROSPECT_KEY, MEASUREMENT_COLUMNS
    )
    workouts = transform_columns(
        transform_columns(workouts, trim, "player_name"), code, "position"
    )
    workouts = transform_columns(workouts, height_inches, "height_text")
    return workouts.withColumnRenamed("height_text", "height_inches")


def clean_draft_picks(bronze: DataFrame) -> DataFrame:
    """Return the latest record per pick, which identifies its final owner, with normalized codes."""
    picks = deduplicate_latest(
        drop_nulls(bronze, "league", "pick"), ("season", "league", "pick")
    )
    return transform_columns(
        transform_columns(picks, code, "team", "position"), trim, "player_name"
    )


COMBINE_RESULTS = Dataset(
    "combine_results", ("scout_id",), clean_combine_results, {"position": 0.10}
)
# Most drafts list a few players without a pick number. Silver drops those rows instead of rejecting the season.
DRAFT_PICKS = Dataset("draft_picks", ("league",), clean_draft_picks, {"team": 0.10})
