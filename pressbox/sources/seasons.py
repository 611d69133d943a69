"""Helpers for seasons, the unit in which data is requested, validated and overwritten.

A season is a four-digit year, so anything with one row per season is small enough to collect or
broadcast, regardless of table size.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType

from pressbox.functions.values import to_int
from pressbox.runtime import union_all

Seasons = int | Iterable[int]


def normalize_seasons(seasons: Seasons) -> list[int]:
    """Return one or more seasons as a sorted, deduplicated list."""
    return sorted(set(seasons)) if isinstance(seasons, Iterable) else [seasons]


def collect_seasons(*dfs: DataFrame) -> list[int]:
    """Collect the distinct non-null seasons across the DataFrames, in ascending order."""
    seasons_df = union_all(df.select(to_int("season").alias("season")) for df in dfs)
    return sorted(row.season for row in seasons_df.dropna().distinct().collect())


def select_seasons(df: DataFrame, seasons: Seasons | None = None) -> DataFrame:
    """Filter an extract to the given seasons, if specified, and cast ``season`` to int.

    An extract without a ``season`` column is assumed to contain the single requested season.
    """
    requested = None if seasons is None else normalize_seasons(seasons)
    if "season" not in df.columns:
        if requested is None or len(requested) != 1:
            raise ValueError(
                "an extract without a season column must be requested for exactly one season"
            )
        return df.withColumn("season", lit(requested[0]))
    if requested is not None:
        # Filter on the stored type where possible, because a narrowing cast prevents predicate pushdown.
        is_integral = isinstance(df.schema["season"].dataType, IntegralType)
        df = df.where(
            (col("season") if is_integral else to_int("season")).isin(requested)
        )
    return df.withColumn("season", to_int("season"))


def group_by_schema(season_dfs: Mapping[int, DataFrame]) -> list[list[int]]:
    """Group seasons whose DataFrames have the same columns and types, so that each group can run as one job."""
    groups: dict[tuple, list[int]] = {}
    for season, df in season_dfs.items():
        groups.setdefault(tuple(df.dtypes), []).append(season)
    return list(groups.values())
