"""Game officials feed: one row per role assignment. Replacements arrive as later records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import code
from pressbox.operators.columns import transform_columns, drop_nulls
from pressbox.operators.dedup import deduplicate_latest


def clean_officials(bronze: DataFrame) -> DataFrame:
    """Return the latest assignment per game and role. Role codes are normalized before deduplication."""
    assignments = transform_columns(
        drop_nulls(bronze, "game_id", "official_role"), code, "official_role"
    )
    return transform_columns(
        deduplicate_latest(assignments, ("season", "game_id", "official_role")),
        trim,
        "official_name",
    )


OFFICIALS = Dataset(
    "officials", ("game_id", "official_role"), clean_officials, {"official_id": 0.10}
)
