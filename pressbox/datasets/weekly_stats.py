"""Weekly player stats from a second provider, which uses its own IDs and team codes."""

from pyspark.sql import DataFrame

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import code, finite_or_null
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import deduplicate_latest

WEEK_KEY = ("season", "stats_id", "week")


def clean_weekly_stats(bronze: DataFrame) -> DataFrame:
    """Return the latest record per player and week, with normalized codes and non-finite points set to null."""
    latest_df = deduplicate_latest(drop_nulls(bronze, "stats_id", "week"), WEEK_KEY)
    return transform_columns(
        transform_columns(latest_df, code, "team", "position"),
        finite_or_null,
        "fantasy_points",
    )


WEEKLY_STATS = Dataset(
    "weekly_stats",
    ("stats_id", "week"),
    clean_weekly_stats,
    {"team": 0.10, "position": 0.10},
)


def get_weekly_points(weekly_stats: DataFrame) -> DataFrame:
    """Return fantasy points per player and week, excluding weeks whose latest record has no finite value."""
    return drop_nulls(clean_weekly_stats(weekly_stats), "fantasy_points").select(
        *WEEK_KEY, "fantasy_points"
    )
