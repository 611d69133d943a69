"""Column helpers for extracts whose optional columns may be missing. Name matching is case-sensitive."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pressbox.errors import MissingColumnsError
from pressbox.functions.values import any_null, to_int

BAD_CAST_COLUMN = "_bad_cast"


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the given column names that exist in the DataFrame."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str], dataset: str) -> None:
    """Raise a single error listing all missing columns, if any. Only the schema is inspected."""
    columns = set(df.columns)
    missing = [name for name in names if name not in columns]
    if missing:
        raise MissingColumnsError(dataset, missing)


def transform_columns(
    df: DataFrame, transform: Callable[[str], Column], *names: str
) -> DataFrame:
    """Apply a transformation to each named column that exists in the DataFrame."""
    return df.withColumns(
        {name: transform(name) for name in get_existing_columns(df, names)}
    )


def cast_to_int_checked(df: DataFrame, *names: str) -> DataFrame:
    """Truncate columns to int, and flag rows with a failed cast in ``BAD_CAST_COLUMN``.

    Raising on a failed cast would abort the job for all seasons. The flag lets the silver job reject
    only the affected seasons.
    """
    cast_failed = col(BAD_CAST_COLUMN) if BAD_CAST_COLUMN in df.columns else lit(False)
    for name in get_existing_columns(df, names):
        cast_failed |= col(name).isNotNull() & to_int(name).isNull()
    return transform_columns(
        df.withColumn(BAD_CAST_COLUMN, cast_failed), to_int, *names
    )


def drop_nulls(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the named columns. Unlike ``dropna``, this keeps NaN."""
    return df.where(~any_null(names))
