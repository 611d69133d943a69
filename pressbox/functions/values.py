"""Column expressions for cleaning numbers, flags and codes. All behave the same with ANSI mode on or off."""

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    substring,
    trim,
    upper,
    when,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def code(name: str) -> Column:
    """Normalize a team, position or role code by trimming and uppercasing it."""
    return upper(trim(name))


def to_int(name: str) -> Column:
    """Cast to int, truncating toward zero. NaN, unparseable strings and out-of-range values become null."""
    return col(name).try_cast("int")


def is_finite(name: str) -> Column:
    """Check whether the value is finite. NaN yields false because Spark orders it above every number."""
    return F.abs(name) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def is_true(name: str) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return col(name).eqNullSafe(True)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(name: str, condition: Column | None = None) -> Column:
    """Sum a column, optionally only over rows matching ``condition``. Return 0 if there are no non-null values."""
    value = col(name) if condition is None else when(condition, col(name))
    return coalesce(F.sum(value), lit(0))


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values per row across the given columns. Empty strings and NaN count as non-null."""
    return sum((col(name).isNotNull().cast("int") for name in columns), lit(0))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the given columns is null. The expression supports Parquet predicate pushdown."""
    return reduce(or_, map(isnull, columns), lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def height_inches(name: str) -> Column:
    """Parse a height such as "74" or "6-2" into inches. Any other format becomes null."""
    text = trim(name)
    feet = substring(text, 1, 1).try_cast("int")
    inches = substring(text, 3, 2).try_cast("int")
    return when(text.rlike(r"\A[0-9]{2}\z"), text.try_cast("int")).when(
        text.rlike(r"\A[0-9]-([0-9]|1[01])\z"), feet * 12 + inches
    )
