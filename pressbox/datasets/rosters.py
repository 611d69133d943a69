"""Roster feed: multiple snapshots per player and season, with varying completeness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from pressbox.datasets.spec import Dataset
from pressbox.functions.values import code, count_non_null
from pressbox.operators.columns import (
    transform_columns,
    drop_nulls,
    get_existing_columns,
)
from pressbox.operators.dedup import deduplicate_latest, deduplicate_most_complete

PLAYER_KEY = ("season", "player_id")
# The columns that count toward a row's completeness: codes, names and personal details.
CODE_COLUMNS = ("team", "team_abbr", "position")
NAME_COLUMNS = ("player_name", "full_name", "first_name", "last_name")
DETAIL_COLUMNS = ("college", "height", "weight", "birth_date", "age")
PROFILE_COLUMNS = CODE_COLUMNS + NAME_COLUMNS + DETAIL_COLUMNS


def normalize_rosters(rosters: DataFrame) -> DataFrame:
    """Drop rows with a null ``gsis_id``, rename it to ``player_id``, normalize codes and trim names."""
    players = drop_nulls(rosters, "gsis_id").withColumnRenamed("gsis_id", "player_id")
    return transform_columns(
        transform_columns(players, code, *CODE_COLUMNS), trim, *NAME_COLUMNS
    )


def with_completeness(players: DataFrame) -> DataFrame:
    """Add ``completeness``, the number of non-null profile columns in each row."""
    return players.withColumn(
        "completeness", count_non_null(get_existing_columns(players, PROFILE_COLUMNS))
    )


def clean_rosters(bronze: DataFrame) -> DataFrame:
    """Return the most complete record per player and season. Ties go to the latest record."""
    return deduplicate_most_complete(
        normalize_rosters(bronze), PLAYER_KEY, PROFILE_COLUMNS
    )


ROSTERS = Dataset(
    "rosters", ("gsis_id",), clean_rosters, {"position": 0.10, "team": 0.10}
)


def get_latest_players(rosters: DataFrame) -> DataFrame:
    """Return the latest record per player and season, without applying quality gates."""
    return deduplicate_latest(normalize_rosters(rosters), PLAYER_KEY)
